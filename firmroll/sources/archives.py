"""Parallel extraction of landed ZIP archives into a bronze folder.

An archives DataFrame has ``archive_name`` and either the content in ``zip_bytes`` or its location
in ``zip_path``. Executors stream each member to the folder through Arrow's file systems, so neither
a member nor an archive referenced by path has to fit in memory.
"""

import hashlib
import io
import logging
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmroll.functions.measures import total
from firmroll.session import get_shuffle_partitions
from firmroll.sources import storage
from firmroll.sources.layout import file_count
from firmroll.sources.parquet import Written, write_layer
from firmroll.sources.task_files import (
    iter_line_blocks,
    list_files,
    open_file_system,
    split_blocks,
    strip_carriage_return,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member_name", pa.string()),
        ("status", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("file_name", pa.string()),
        ("error", pa.string()),
    ]
)

_STAGED_FILE_SCHEMA = _MANIFEST_SCHEMA.append(pa.field("draft", pa.string()))

_SPLIT_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "zip_path": pa.string(),
        "first": pa.int64(),
        "end": pa.int64(),
    }
)

_BLOCK_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member_no", pa.int64()),
        ("member_name", pa.string()),
        ("line_no", pa.int64()),
        ("block", pa.binary()),
        ("error", pa.string()),
    ]
)

# Bronze readers ignore these subfolders.
_MANIFEST_FOLDER = "_manifest"
_DRAFTS_FOLDER = "_drafts"

_CHUNK_BYTES = 1 << 20
_BATCH_ROWS, _BATCH_BYTES = 10_000, 8 << 20

# Target split size when distributing a stored archive across tasks. Each member counts as at least
# one chunk, to approximate the cost of opening a file.
PART_BYTES = 128 << 20

# File systems limit file name length. The manifest records the full member name.
_NAME_SUFFIX_LENGTH = 120

# Exceptions that zipfile and its codecs raise for corrupt, encrypted or unsupported content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage failure, as opposed to archive corruption. Fails the task so Spark retries it."""


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List all files in a landing folder as an archives DataFrame, without reading content."""
    return (
        list_files(spark, folder)
        .select("file_name", "path")
        .toDF("archive_name", "zip_path")
    )


def unpack(archives: DataFrame, bronze_folder: str) -> Written:
    """Extract the members of every valid ``.zip`` archive and write a manifest.

    The manifest has one row per member, with status ``csv`` or ``other`` and its output
    ``file_name``. A corrupt archive produces no files and has one ``broken`` row with the
    ``error``. The result counts ``csv_files``, their ``csv_bytes`` and ``broken_archives``.

    Members are staged and only moved to their final paths once the whole archive is validated.
    An archive referenced by path has its members distributed across tasks, so it can be any size.
    """
    folder = storage.qualified(archives.sparkSession, bronze_folder)
    zip_archives = _complete(archives)
    if "zip_path" in zip_archives.columns:
        splits = _flat_map_rows(
            zip_archives, partial(_plan_splits, limit=PART_BYTES), _SPLIT_SCHEMA
        )
        repartitioned_df = splits.repartition(
            get_shuffle_partitions(archives.sparkSession), "archive_name", "first"
        )
        staged_df = storage.materialize(
            _flat_map_rows(
                repartitioned_df, _extract_to_staging, _STAGED_FILE_SCHEMA, folder
            ),
            "drafts",
        )
        manifest_df = _flat_map_rows(
            _with_archive_errors(staged_df),
            _finalize_staged_file,
            _MANIFEST_SCHEMA,
            folder,
        )
    else:
        manifest_df = _flat_map_rows(
            zip_archives, _extract_archive, _MANIFEST_SCHEMA, folder
        )

    is_csv = F.col("status") == "csv"
    manifest = write_layer(
        manifest_df,
        storage.join(bronze_folder, _MANIFEST_FOLDER),
        csv_files=F.count_if(is_csv),
        csv_bytes=total(F.when(is_csv, F.col("size_bytes"))),
        broken_archives=F.count_if(F.col("status") == "broken"),
    )
    if corrupt_count := manifest.counts["broken_archives"]:
        log.warning(
            "Skipped %d broken archives; %s lists them.", corrupt_count, manifest.path
        )
    return manifest


def read_csv_blocks(archives: DataFrame) -> DataFrame:
    """Read CSV members as blocks of whole lines, decompressing each once without writing files.

    If an archive is corrupt, its last row has an ``error``.
    """
    return _flat_map_rows(_complete(archives), _iter_blocks, _BLOCK_SCHEMA)


def broken_archives(blocks: DataFrame) -> DataFrame:
    """Return ``archive_name`` and ``error`` for corrupt archives found by ``read_csv_blocks``."""
    return blocks.where(F.col("error").isNotNull()).select("archive_name", "error")


def blocks_to_csv_lines(blocks: DataFrame, corrupt_archives: DataFrame) -> DataFrame:
    """Split blocks into numbered lines with lineage columns, excluding ``corrupt_archives``."""
    lines = split_blocks(
        blocks.drop("error").join(corrupt_archives, "archive_name", "left_anti")
    )
    return lines.select(
        "archive_name",
        "member_no",
        F.col("member_name").alias("file_name"),
        (F.col("line_no") + F.col("place")).alias("line_no"),
        strip_carriage_return(F.col("line_bytes")).alias("line_bytes"),
    )


def _complete(archives: DataFrame) -> DataFrame:
    """Select the name and the content or path of each completed (``.zip``) download."""
    content_col = "zip_bytes" if "zip_bytes" in archives.columns else "zip_path"
    zip_archives = archives.where(F.col("archive_name").endswith(".zip")).select(
        "archive_name", content_col
    )
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    # Extraction costs far more per byte than a scan, so repartition a table with few files first.
    return (
        zip_archives.repartition(parallelism, "archive_name")
        if file_count(archives) < parallelism
        else zip_archives
    )


def _flat_map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[dict]],
    schema: pa.Schema,
    folder: str = "",
) -> DataFrame:
    """Flat-map ``func`` over rows, also passing the file system and path of ``folder`` if set."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_args = open_file_system(folder) if folder else ()
        buffer = []
        buffered_bytes = 0
        for input_row in (row for batch in batches for row in batch.to_pylist()):
            for output_row in func(input_row, *fs_args):
                buffer.append(output_row)
                buffered_bytes += len(output_row.get("block", b""))
                if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def _with_archive_errors(staged_df: DataFrame) -> DataFrame:
    """Propagate split errors to an archive's staged files; keep one ``broken`` row per archive."""
    grouped_errors = staged_df.where("status = 'broken'").groupBy(
        "archive_name", "status"
    )
    errors = grouped_errors.agg(F.min("error").alias("error"))
    members = staged_df.where("status != 'broken'").drop("error")
    joined_df = members.join(errors.drop("status"), "archive_name", "left")
    combined_df = joined_df.unionByName(errors, allowMissingColumns=True)
    return combined_df.repartition(
        get_shuffle_partitions(staged_df.sparkSession), "archive_name", "file_name"
    )


def _plan_splits(archive: dict, limit: int) -> list[dict]:
    """Group archive entries into ``[first, end)`` ranges, reading only the central directory."""
    starts, split_bytes = [0], 0
    try:
        with _open_archive(archive) as zip_file:
            for member_no, entry in enumerate(zip_file.infolist()):
                if split_bytes >= limit:
                    starts, split_bytes = [*starts, member_no], 0
                split_bytes += max(entry.file_size, _CHUNK_BYTES)
    except _CORRUPTION_ERRORS:
        # Fall back to a single split; the task that extracts it hits and reports the same error.
        starts = [0]
    ends = [*starts[1:], None]
    return [{**archive, "first": start, "end": end} for start, end in zip(starts, ends)]


def _iter_blocks(archive: dict) -> Iterator[dict]:
    archive_info = {"archive_name": archive["archive_name"]}
    try:
        with _open_archive(archive) as zip_file:
            for member_no, entry in enumerate(zip_file.infolist()):
                block_info = {
                    **archive_info,
                    "member_no": member_no,
                    "member_name": entry.filename,
                    "line_no": 1,
                }
                with zip_file.open(entry) as member:
                    for block in (
                        iter_line_blocks(member)
                        if entry.filename.endswith(".csv")
                        else ()
                    ):
                        yield {**block_info, "block": block}
                        block_info["line_no"] += block.count(b"\n") + 1
                    _verify_checksum(member)
    except _CORRUPTION_ERRORS as error:
        yield {**archive_info, "error": repr(error)}


def _verify_checksum(member: io.BufferedIOBase) -> None:
    """Read a member to EOF to trigger its CRC check."""
    while member.read(_CHUNK_BYTES):
        pass


def _extract_archive(archive: dict, system: fs.FileSystem, folder: str) -> list[dict]:
    staged_files = _extract_to_staging(archive, system, folder)
    return [
        row
        for staged_file in staged_files
        for row in _finalize_staged_file(staged_file, system, folder)
    ]


def _extract_to_staging(part: dict, system: fs.FileSystem, folder: str) -> list[dict]:
    """Extract an archive or one split to staging, deleting its staged files if it is corrupt."""
    archive_name = part["archive_name"]
    rows, staged_names = [], []
    system.create_dir(f"{folder}/{_DRAFTS_FOLDER}")
    try:
        with _open_archive(part) as zip_file:
            entries = list(enumerate(zip_file.infolist()))
            for member_no, entry in entries[part.get("first") : part.get("end")]:
                with zip_file.open(entry) as member:
                    if entry.is_dir():
                        _verify_checksum(member)
                        continue
                    staged_names.append(uuid4().hex)
                    size, digest = _copy_with_checksum(
                        member, system, f"{folder}/{_DRAFTS_FOLDER}/{staged_names[-1]}"
                    )
                rows.append(
                    {
                        "archive_name": archive_name,
                        "member_name": entry.filename,
                        "status": "csv" if entry.filename.endswith(".csv") else "other",
                        "size_bytes": size,
                        "sha256": digest,
                        "file_name": _member_file_name(
                            archive_name, member_no, entry.filename
                        ),
                        "draft": staged_names[-1],
                    }
                )
    except _CORRUPTION_ERRORS as error:
        for staged_name in staged_names:
            system.delete_file(f"{folder}/{_DRAFTS_FOLDER}/{staged_name}")
        return [
            {"archive_name": archive_name, "status": "broken", "error": repr(error)}
        ]
    return rows


def _finalize_staged_file(row: dict, system: fs.FileSystem, folder: str) -> list[dict]:
    """Commit a file staged by this run, or delete it if its archive is corrupt. Idempotent."""
    if row["status"] == "broken":
        return [row]
    staged_path = f"{folder}/{_DRAFTS_FOLDER}/{row['draft']}"
    final_path = f"{folder}/{row['file_name']}"
    if row.get("error"):
        if system.get_file_info(staged_path).is_file:
            system.delete_file(staged_path)
        return []
    try:
        system.move(staged_path, final_path)
    except OSError:
        if system.get_file_info(final_path).size != row["size_bytes"]:
            raise
    return [row]


def _member_file_name(archive_name: str, number: int, member_name: str) -> str:
    """Build a flat, unique file name for a member that is stable across task retries."""
    archive_hash = hashlib.sha256(archive_name.encode()).hexdigest()[:32]
    return f"{archive_hash}-{number}-{re.sub(r'[^A-Za-z0-9._-]', '_', member_name)[-_NAME_SUFFIX_LENGTH:]}"


def _copy_with_checksum(
    member: io.BufferedIOBase, system: fs.FileSystem, path: str
) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    with _wrap_storage_errors():
        target = system.open_output_stream(path, compression=None)
    try:
        while chunk := member.read(_CHUNK_BYTES):
            size += len(chunk)
            digest.update(chunk)
            with _wrap_storage_errors():
                target.write(chunk)
    finally:
        with _wrap_storage_errors():
            target.close()
    return size, digest.hexdigest()


class _StoredFile(io.RawIOBase):
    """Archive reader that raises ``StorageError`` to distinguish read failures from corruption."""

    def __init__(self, uri: str):
        with _wrap_storage_errors():
            system, path = open_file_system(uri)
            self._file = system.open_input_file(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            # The zipfile module seeks before the start of a short file and expects an OSError.
            raise OSError(str(error)) from error

    def readinto(self, buffer: bytearray) -> int:
        if self._file.tell() >= self._file.size():
            return 0
        with _wrap_storage_errors():
            return self._file.readinto(buffer)


@contextmanager
def _open_archive(archive: dict) -> Iterator[zipfile.ZipFile]:
    if "zip_bytes" in archive:
        source = io.BytesIO(archive["zip_bytes"])
    else:
        source = io.BufferedReader(_StoredFile(archive["zip_path"]), _CHUNK_BYTES)
    with source, zipfile.ZipFile(source) as zip_file:
        yield zip_file


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError) as error:
        raise StorageError(str(error)) from error
