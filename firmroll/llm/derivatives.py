"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Records are converted independently, so the job runs in a single pass without a shuffle and is
unaffected by host skew.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmroll.llm.warc import (
    Record,
    build_record,
    digest,
    digest_matches,
    batch_records,
    parse_record,
    read_warc,
    write_warc,
)
from firmroll.llm.web_pages import dechunk_payload, parse_response, read_page


class DerivedRecord(NamedTuple):
    """An output row of ``derive_records``."""

    record_type: str
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_payload_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


_SCHEMA = pa.schema(
    [
        (name, pa.binary() if name == "record" else pa.string())
        for name in DerivedRecord._fields
    ]
)


def derive_records(records: DataFrame) -> DataFrame:
    """Convert the WARC responses in the binary ``record`` column to ``DerivedRecord`` rows.

    Each response yields a ``metadata`` record: JSON containing all WARC and HTTP headers, the
    digests and their validation results, the title and the links. A successful HTML or plain-text
    response also yields a ``conversion`` record with the full text, even if it is empty. Both
    refer to the response, list each other as concurrent, and keep its URI, date and digests.

    Errors are reported in ``problem``; if text extraction fails, no conversion record is emitted.
    A null or unparseable record yields one ``rejected`` row, and other record types are skipped.
    A response without an id is identified by its digest. New ids are deterministic, so duplicate
    rows and task retries produce identical records. Other columns are ignored.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (record.as_py() for batch in batches for record in batch["record"])
        return batch_records(
            (row for source in sources for row in convert_record(source)), _SCHEMA
        )

    return records.select("record").mapInArrow(
        convert_batches, from_arrow_schema(_SCHEMA)
    )


def convert_archives(spark: SparkSession, warc_dir: str, output_dir: str) -> DataFrame:
    """Convert WARC files to WAT and WET files in a new directory and return the output index."""
    extension = F.when(F.col("record_type") == "metadata", "warc.wat").otherwise(
        "warc.wet"
    )
    derived = derive_records(read_warc(spark, warc_dir)).withColumn(
        "extension", extension
    )
    return write_warc(derived, output_dir).drop("extension")


def convert_record(record: bytes | None) -> list[DerivedRecord]:
    """Convert a single WARC record to the rows described in ``derive_records``."""
    try:
        source = parse_record(record or b"")
    except ValueError as error:
        return [DerivedRecord("rejected", problem=str(error))]
    if source.fields.get("warc-type") != "response":
        return []
    metadata, text = _extract_metadata_and_text(source)
    blocks = {
        "metadata": ("application/json", json.dumps(metadata, separators=(",", ":")))
    }
    if text is not None:
        blocks["conversion"] = "text/plain; charset=utf-8", text

    source_id = source.fields.get("warc-record-id") or f"<urn:{digest(record)}>"
    uri = source.fields.get("warc-target-uri")
    date = source.fields.get("warc-date")
    seed = f"{source_id} {metadata['Block-Digest']}"
    ids = {kind: f"<{uuid5(NAMESPACE_URL, f'{kind} {seed}').urn}>" for kind in blocks}
    rows = []
    for kind, (content_type, content) in blocks.items():
        block = content.encode(errors="replace")
        digests = metadata.get("Payload-Digest"), digest(block)
        headers = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", ids[kind]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            *(("WARC-Concurrent-To", ids[other]) for other in ids if other != kind),
            ("WARC-Source-Block-Digest", metadata["Block-Digest"]),
            ("WARC-Source-Payload-Digest", digests[0]),
            ("WARC-Block-Digest", digests[1]),
            ("WARC-Truncated", source.fields.get("warc-truncated")),
            ("Content-Type", content_type),
        ]
        serialized = build_record(headers, block)
        rows.append(
            DerivedRecord(
                kind,
                ids[kind],
                source_id,
                uri,
                *digests,
                metadata["Problem"],
                serialized,
            )
        )
    return rows


def _extract_metadata_and_text(source: Record) -> tuple[dict, str | None]:
    """Return the content of a response's metadata record and its extracted text, if any."""
    metadata = {
        "WARC-Headers": source.headers,
        **_build_digest_metadata(source, "Block", source.block),
    }
    text, problems = None, []
    try:
        response = parse_response(source.block)
        metadata |= {"HTTP-Status": response.status, "HTTP-Headers": response.headers}
        # Crawlers disagree on whether the payload digest includes chunked transfer framing.
        metadata |= _build_digest_metadata(
            source, "Payload", dechunk_payload(response), response.payload
        )
        if page := read_page(response):
            metadata |= {"Title": page.title, "Links": page.links}
            text = page.text if response.status // 100 == 2 else None
    except ValueError as error:
        problems.append(str(error))
    for part in ("Block", "Payload"):
        if metadata.get(f"{part}-Digest-Holds") is False:
            problems.append(f"wrong {part.lower()} digest")
    return metadata | {"Problem": "; ".join(problems) or None}, text


def _build_digest_metadata(source: Record, part: str, *variants: bytes) -> dict:
    """Return the declared digest and whether it matches any of the content ``variants``.

    If no digest is declared, compute one from the first variant.
    """
    declared = source.fields.get(f"warc-{part.lower()}-digest")
    is_valid = None
    for content in variants if declared else ():
        is_valid = is_valid or digest_matches(declared, content)
    return {
        f"{part}-Digest": declared or digest(variants[0]),
        f"{part}-Digest-Holds": is_valid,
    }
