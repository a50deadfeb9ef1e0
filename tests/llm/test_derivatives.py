"""Tests for WARC metadata and text extraction. All pages, valid or malformed, are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from firmroll.llm.derivatives import convert_archives, convert_record, derive_records
from firmroll.llm.warc import build_record, parse_record, read_warc
from firmroll.llm.web_pages import parse_html
from tests.compare import collect_rows, collect_sorted_values

PAGE = """<!DOCTYPE html><html><head><TITLE>Caf&eacute;  one</TITLE><style>p{}</style>
<script>var t="</p>";</script></head><body><!-- <p>hidden --><nav><a href='/a?x=1&amp;y'>Home</a>
</nav><p title="a > b">Olá <b>wor</b>ld,
again<br>1 < 2 &lt;p&gt;<A HREF=next>on</A>"""
TEXT = "Home\nOlá world, again\n1 < 2 <p>on"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    payload=PAGE.encode(), http="Content-Type: text/html", status=200, **warc_fields
):
    block = f"HTTP/1.1 {status} X\r\n{http}\r\n\r\n".encode() + payload
    headers = {
        "Type": "response",
        "Record-ID": "<urn:test:1>",
        "Date": "2025-01-02T03:04:05Z",
        "Target-URI": "https://example.com/",
        "Block-Digest": sha1(block),
        "Payload-Digest": sha1(payload),
    }
    headers |= {name.replace("_", "-"): value for name, value in warc_fields.items()}
    return build_record(
        [(f"WARC-{name}", value) for name, value in headers.items()], block
    )


def extract_record_text(record):
    rows = convert_record(record)
    return parse_record(rows[1].record).block.decode() if rows[1:] else None


def test_derived_records_are_linked_and_preserve_headers_and_digests():
    http = "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n c"
    source = parse_record(
        raw_record := make_response_record(http=http, IP_Address="192.0.2.1")
    )
    metadata, conversion = (
        parse_record(row.record) for row in convert_record(raw_record)
    )

    assert (metadata.fields["warc-type"], conversion.fields["warc-type"]) == (
        "metadata",
        "conversion",
    )
    for record, concurrent_record in ((metadata, conversion), (conversion, metadata)):
        assert record.fields["warc-refers-to"] == "<urn:test:1>"
        assert (
            record.fields["warc-concurrent-to"]
            == concurrent_record.fields["warc-record-id"]
        )
        assert record.fields["warc-block-digest"] == sha1(record.block)
        assert record.fields["warc-source-block-digest"] == sha1(source.block)
        assert record.fields["warc-source-payload-digest"] == sha1(PAGE.encode())
        assert all(
            record.fields[name] == source.fields[name]
            for name in ("warc-date", "warc-target-uri")
        )
    metadata_json = json.loads(metadata.block)
    assert metadata_json["WARC-Headers"] == [list(header) for header in source.headers]
    assert metadata_json["HTTP-Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b; c"],
    ]
    assert (metadata_json["Title"], metadata_json["Links"]) == (
        "Café one",
        ["/a?x=1&y", "next"],
    )
    assert metadata_json["Block-Digest-Holds"] and metadata_json["Payload-Digest-Holds"]
    assert conversion.block.decode() == TEXT


@pytest.mark.parametrize(
    ("payload", "http"),
    [
        (PAGE.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"),
        (b"<meta charset='windows-1252'>" + PAGE.encode("cp1252"), "Server: x"),
        (PAGE.encode("utf-16"), "Content-Type: text/html; charset=utf-8"),
        (PAGE.encode(), "Content-Type: TEXT/HTML; charset=base64"),
        (gzip.compress(PAGE.encode()), "Content-Encoding: gzip"),
        (zlib.compress(PAGE.encode())[2:-4], "Content-Encoding: deflate"),
        (
            b"3\r\n<p>\r\n%x;x\r\n%s\r\n0\r\n\r\n" % (len(PAGE) + 1, PAGE.encode()),
            "Transfer-Encoding: chunked",
        ),
        (TEXT.encode(), "Content-Type: text/plain"),
    ],
    ids=["header", "meta", "mark", "no charset", "gzip", "deflate", "chunked", "plain"],
)
def test_extracts_same_text_across_encodings(payload, http):
    assert extract_record_text(make_response_record(payload, http)) == TEXT


@pytest.mark.parametrize(
    ("record", "expected"),
    [
        (None, [("rejected", "not a WARC record")]),
        (
            make_response_record()[:-30],
            [("rejected", "the block is shorter than stated")],
        ),
        (make_response_record(Type="request"), []),
        (make_response_record(status=404), [("metadata", None)]),
        (
            make_response_record(b"\x89PNG", "Content-Type: image/png"),
            [("metadata", None)],
        ),
        (
            make_response_record(b"junk", "Content-Encoding: gzip"),
            [("metadata", "the body cannot be inflated whole")],
        ),
        (
            build_record([("WARC-Type", "response")], b"dns"),
            [("metadata", "not an HTTP response")],
        ),
        (
            make_response_record(Payload_Digest=sha1(b"other")),
            [
                ("metadata", "wrong payload digest"),
                ("conversion", "wrong payload digest"),
            ],
        ),
    ],
    ids=range(8),
)
def test_handles_invalid_and_unsupported_records(record, expected):
    assert [
        (row.record_type, row.problem) for row in convert_record(record)
    ] == expected


@pytest.mark.parametrize(
    "junk", ["<a ", "<!--", "<script>", '<p "', "<p x='", '<a href="', "<"]
)
def test_parses_malformed_html_in_linear_time(junk):
    start_time = time.process_time()
    parse_html(junk * 100_000)
    assert time.process_time() - start_time < 5


def test_derive_records_handles_edge_cases(spark):
    malformed_record = make_response_record(
        b"", Record_ID=None, Date=None, Target_URI="a\r\nWARC-Type: forged"
    )
    records = [
        None,
        make_response_record(),
        make_response_record(),
        malformed_record,
        make_response_record(b"<p>long" * 200_000, Record_ID="<long>"),
    ]
    records_df = spark.createDataFrame(
        [(record, "mine") for record in records], "record binary, problem string"
    )
    expected = [tuple(row) for record in records for row in convert_record(record)]
    assert sorted(
        (tuple(row.values()) for row in collect_rows(derive_records(records_df))),
        key=str,
    ) == sorted(expected, key=str)
    assert (
        extract_record_text(malformed_record),
        extract_record_text(records[-1]),
    ) == ("", "\n".join(["long"] * 200_000))
    assert derive_records(records_df.limit(0)).collect() == []


def test_converted_archives_are_indexed_and_round_trip(spark, tmp_path):
    records = [
        make_response_record(f"<p>page {n}\r\n\r\n".encode(), Record_ID=f"<urn:{n}>")
        for n in range(7)
    ]
    (source_dir := tmp_path / "crawl 1").mkdir()
    (source_dir / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:3])))
    (source_dir / "b.warc").write_bytes(
        b"".join([make_response_record(Type="warcinfo"), *records[3:5]])
    )
    (source_dir / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[5:]))[:-60]
    )
    index = collect_rows(
        convert_archives(spark, str(source_dir), str(tmp_path / "out"))
    )

    expected = {
        row.record_id: row.record
        for record in records[:6]
        for row in convert_record(record)
    }
    assert [row["record_type"] for row in index if not row["stored_in"]] == ["rejected"]
    for row in (row for row in index if row["stored_in"]):
        gzip_member = (tmp_path / "out" / row["stored_in"]).read_bytes()[
            row["offset"] :
        ][: row["length"]]
        assert gzip.decompress(gzip_member) == expected[row["record_id"]]
        assert (".wat." in row["stored_in"]) == (row["record_type"] == "metadata")
    assert collect_sorted_values(
        read_warc(spark, str(tmp_path / "out"), "*.gz"), "record"
    ) == sorted(expected.values())
    with pytest.raises(FileExistsError):
        convert_archives(spark, str(source_dir), str(tmp_path / "out"))
