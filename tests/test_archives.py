"""Tests for archive extraction. The corrupt and malicious archives are synthetic."""

import hashlib
import zipfile

import pytest

from firmroll.sources import archives, bronze
from firmroll.sources.storage import materialize
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.tables import create_input_df, landed_archive_row, make_zip

MEMBERS = [
    ("a.csv", "1,ção\r\n\r\n2"),
    ("a.csv", "same name\n"),
    ("../../outside.csv", "escape"),
    ("/absolute.csv", "escape"),
    ("in/_hidden.csv", "x\n" * 25_000),
    ("empty.csv", ""),
    ("notes.CSV", "x"),
    ("packed.gz", "not compressed"),
]
VALID_ZIP = make_zip(("in/", ""), *MEMBERS)
UNCOMPRESSED_ZIP = make_zip(
    ("good.csv", "fine"), ("bad.csv", "payload"), compression=zipfile.ZIP_STORED
)
ARCHIVES = {
    "_one.zip": VALID_ZIP,
    "two + 100%.zip": VALID_ZIP,
    "nothing.zip": make_zip(),
    "later.zip.download": VALID_ZIP,
    "LOUD.ZIP": VALID_ZIP,
    "checksum.zip": UNCOMPRESSED_ZIP.replace(b"payload", b"PAYLOAD"),
    "cut.zip": VALID_ZIP[:-30],
    "headless.zip": VALID_ZIP[40:],
    "page.zip": b"<html>Not found</html>",
    "zero.zip": b"",
}


@pytest.fixture(params=["table", "folder"])
def landed_archives(request, spark, monkeypatch, tmp_path_factory):
    # Force one extraction task per member for archives read from a directory.
    monkeypatch.setattr(archives, "PART_BYTES", 1)
    if request.param == "table":
        return create_input_df(
            spark,
            "landed_archives",
            [landed_archive_row(*item) for item in ARCHIVES.items()],
        )
    zip_dir = tmp_path_factory.mktemp("zip")
    for name, content in ARCHIVES.items():
        (zip_dir / name).write_bytes(content)
    return archives.list_archives(spark, str(zip_dir))


def test_unpack_preserves_content_and_prevents_path_traversal(
    landed_archives, tmp_path
):
    bronze_dir = tmp_path / "deep" / "down" / "bronze 1"
    manifest = archives.unpack(landed_archives, str(bronze_dir))
    extracted_rows = collect_rows(manifest.rows.filter("status != 'broken'"))

    actual_members = []
    for row in extracted_rows:
        content = (bronze_dir / row["file_name"]).read_bytes()
        assert row["size_bytes"] == len(content)
        assert row["sha256"] == hashlib.sha256(content).hexdigest()
        assert (row["status"] == "csv") == row["file_name"].endswith(".csv")
        actual_members.append((row["member_name"], content.decode("latin-1")))
    assert sorted(actual_members) == sorted(MEMBERS * 2)
    assert manifest.counts == {
        "csv_files": 12,
        "csv_bytes": 100_064,
        "broken_archives": 5,
    }

    files = {path for path in tmp_path.rglob("*") if path.is_file()}
    files -= set(bronze_dir.glob("_manifest/*"))
    assert files == {bronze_dir / row["file_name"] for row in extracted_rows}


def test_manifest_lists_each_corrupt_archive_once(landed_archives, tmp_path):
    corrupt_df = archives.unpack(landed_archives, str(tmp_path)).rows.filter(
        "status = 'broken'"
    )
    names = ["checksum.zip", "cut.zip", "headless.zip", "page.zip", "zero.zip"]
    assert collect_sorted_values(corrupt_df, "archive_name", "member_name") == [
        (name, None) for name in names
    ]


def test_unpack_is_idempotent_and_matches_direct_read(spark, landed_archives, tmp_path):
    for _ in range(2):
        manifest = archives.unpack(landed_archives, str(tmp_path))
    unpacked_df = bronze.Folder.listed(spark, str(tmp_path), ".csv").numbered_lines()
    member_lines_df = unpacked_df.join(manifest.rows, "file_name").withColumn(
        "file_name", manifest.rows.member_name
    )
    blocks_df = archives.read_csv_blocks(landed_archives)
    direct_df = archives.blocks_to_csv_lines(
        blocks_df, archives.broken_archives(blocks_df)
    ).drop("member_no")
    assert collect_sorted_values(
        direct_df, *direct_df.columns
    ) == collect_sorted_values(member_lines_df, *direct_df.columns)


def test_single_archive_is_distributed_across_tasks(spark, monkeypatch, tmp_path):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(archives.storage, "materialize", materialize_spy)
    (tmp_path / "all.zip").write_bytes(
        make_zip(*((f"{number}.csv", "x") for number in range(600)))
    )
    manifest = archives.unpack(
        archives.list_archives(spark, str(tmp_path)), str(tmp_path / "out")
    )
    assert manifest.counts["csv_files"] == len(list(tmp_path.glob("out/*.csv"))) == 600
    assert materialized_dfs[0].select("_metadata.file_name").distinct().count() > 1


def test_storage_error_is_not_treated_as_corrupt_archive(spark, tmp_path):
    missing_rows = [("lost.zip", (tmp_path / "lost.zip").as_uri())]
    missing_df = spark.createDataFrame(
        missing_rows, "archive_name string, zip_path string"
    )
    with pytest.raises(Exception, match="StorageError"):
        archives.unpack(missing_df, str(tmp_path / "bronze"))


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    manifest = archives.unpack(
        create_input_df(spark, "landed_archives", []), str(tmp_path)
    )
    assert_same_rows(manifest.rows, [])
    assert manifest.counts == {"csv_files": 0, "csv_bytes": 0, "broken_archives": 0}
