"""Serialize and parse WARC records (ISO 28500), and read and write WARC files as DataFrames."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from firmroll.sources import storage
from firmroll.sources.parquet import write_layer
from firmroll.sources.task_files import open_file_system

Headers = list[tuple[str, str]]

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"

# A task flushes its buffered records once they reach this many bytes.
_BATCH_BYTES = 8 * 1024**2

_RECORDS_SCHEMA = pa.schema(
    {"file_name": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
)
_LOCATION_SCHEMA = pa.schema(
    {"stored_in": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)

# Spark's readers skip names that start with an underscore.
_INDEX_FOLDER = "_index"


class Record(NamedTuple):
    """A WARC record: ordered headers, the first value per lowercase name, and the content block."""

    headers: Headers
    fields: dict[str, str]
    block: bytes


def digest(content: bytes) -> str:
    """Return the content's digest in the ``sha1:<base32>`` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str, content: bytes) -> bool | None:
    """Check a Base32 or hex digest against the content; return None for an unknown algorithm."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    return value.rstrip("=") in (actual_base32, actual.hex())


def build_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record with its Content-Length.

    Null headers are omitted, and line breaks in headers are escaped.
    """
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    header_text = "\r\n".join([_VERSION, *escaped, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> Record:
    """Parse a WARC record; raise ``ValueError`` if it is invalid or truncated."""
    header_bytes, separator, rest = record.partition(_BLANK_LINE)
    if not header_bytes.startswith(b"WARC/") or not separator:
        raise ValueError("not a WARC record")
    headers, fields = parse_headers(header_bytes.decode(errors="replace"))
    length = fields.get("content-length", "")
    if not length.isdecimal() or int(length) > len(rest):
        raise ValueError("the block is shorter than stated")
    return Record(headers, fields, rest[: int(length)])


def parse_headers(header_text: str) -> tuple[Headers, dict[str, str]]:
    """Parse and unfold the ``Name: value`` headers that follow the start line.

    Returns them as an ordered list and as a dict keyed by lowercase name.
    """
    headers = []
    for line in header_text.split("\n")[1:]:
        if line[:1] in (" ", "\t") and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name, value.strip()))
    return headers, {name.lower(): value for name, value in reversed(headers)}


def batch_records(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded batches. Each row's last value must be a record or null."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1] or _BLANK_LINE)
        if size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*batch)), schema=schema)
            batch, size = [], 0
    if batch:
        yield pa.record_batch(list(zip(*batch)), schema=schema)


def read_warc(
    spark: SparkSession, folder: str, pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Read a folder's matching files as ``file_name``, ``record_no`` (1-based) and ``record``.

    Tasks stream their files, so only a record has to fit in memory, not a whole file. A corrupt
    file ends with a truncated or null record, which ``parse_record`` then rejects.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (uri.rpartition("/")[2], record_no, record)
            for batch in batches
            for uri in batch["path"].to_pylist()
            for record_no, record in enumerate(_iter_file_records(uri), 1)
        )
        return batch_records(rows, _RECORDS_SCHEMA)

    files = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern).select("path")
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def write_warc(df: DataFrame, folder: str) -> DataFrame:
    """Write each ``record`` to a file with its row's ``extension``, in a new folder.

    Each record is a separate gzip member, which allows random access. Returns the stored index:
    the input rows without ``record``, plus ``stored_in``, ``offset`` and ``length``, which are
    null for null records. Files get their final names only once complete, and the index is
    written last.
    """
    spark = df.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    uri = storage.qualified(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_file_system(uri)
        fs.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex
        files = {}

        def append_record(extension: str, record: bytes | None) -> tuple:
            if record is None:
                return None, None, None
            name = f"part-{partition_id:05}.{extension}.gz"
            if name not in files:
                temp_file = fs.open_output_stream(
                    f"{path}/.{attempt_id}-{name}", compression=None
                )
                files[name] = stack.enter_context(temp_file)
            return (
                name,
                files[name].tell(),
                files[name].write(gzip.compress(record, 6, mtime=0)),
            )

        with ExitStack() as stack:
            for batch in filter(len, batches):
                locations = map(
                    append_record,
                    batch["extension"].to_pylist(),
                    batch["record"].to_pylist(),
                )
                index = batch.drop_columns("record")
                for field, values in zip(_LOCATION_SCHEMA, zip(*locations)):
                    index = index.append_column(field, pa.array(values, field.type))
                yield index
        for name in files:
            fs.move(f"{path}/.{attempt_id}-{name}", f"{path}/{name}")

    schema = StructType(
        [*df.drop("record").schema, *from_arrow_schema(_LOCATION_SCHEMA)]
    )
    index = df.mapInArrow(write_partition, schema)
    return write_layer(index, storage.join(folder, _INDEX_FOLDER)).rows


def _iter_file_records(uri: str) -> Iterator[bytes | None]:
    fs, path = open_file_system(uri)
    with fs.open_input_stream(path, compression=None) as raw_stream:
        stream = (
            gzip.GzipFile(fileobj=raw_stream)
            if path.endswith(".gz")
            else io.BufferedReader(raw_stream)
        )
        try:
            while header_bytes := _read_header_block(stream):
                length = parse_headers(header_bytes.decode(errors="replace"))[1].get(
                    "content-length", ""
                )
                if not header_bytes.startswith(b"WARC/") or not length.isdecimal():
                    yield None
                    return
                block = _read_up_to(stream, int(length))
                yield header_bytes + block + (
                    _BLANK_LINE if len(block) == int(length) else b""
                )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _read_up_to(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_header_block(stream: io.BufferedIOBase) -> bytes:
    """Skip blank lines between records, then read up to and including the next blank line."""
    lines = []
    for line in stream:
        if lines or line.strip():
            lines.append(line)
            if not line.strip() or not lines[0].startswith(b"WARC/"):
                break
    return b"".join(lines)
