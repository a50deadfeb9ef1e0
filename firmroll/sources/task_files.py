"""Access cluster storage from executor tasks through PyArrow file systems.

This covers cases Spark's built-in readers do not: they cannot open ZIP files, and they skip files
that are empty or whose names start with a dot or an underscore.
"""

import io
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmroll.sources import storage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_LIST_SCHEMA = pa.schema(
    {"file_name": pa.string(), "path": pa.string(), "size_bytes": pa.int64()}
)

# Hadoop writes a sidecar checksum for each file on a local disk. These are not user data.
_CHECKSUM_FILE_PATTERN = r"\..+\.crc"

_BLOCK_BYTES = 1 << 20


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI (unescaped, ``s3a`` for S3)."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", quote(uri, safe="/:@")))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``file_name``, ``path`` and ``size_bytes``, without recursing."""
    uri = storage.qualified(spark, folder).rstrip("/")

    def scan_directory(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_file_system(uri)
        files = [
            dict(
                zip(
                    _FILE_LIST_SCHEMA.names,
                    (info.base_name, f"{uri}/{info.base_name}", info.size),
                )
            )
            for info in file_system.get_file_info(fs.FileSelector(path))
            if info.is_file and not re.fullmatch(_CHECKSUM_FILE_PATTERN, info.base_name)
        ]
        yield pa.RecordBatch.from_pylist(files, _FILE_LIST_SCHEMA)

    return spark.range(0, 1, numPartitions=1).mapInArrow(
        scan_directory, from_arrow_schema(_FILE_LIST_SCHEMA)
    )


def iter_line_blocks(
    stream: io.BufferedIOBase, length: float = float("inf")
) -> Iterator[bytes]:
    """Yield blocks of lines starting in the next ``length`` bytes, minus each block's final LF."""
    while length > 0 and (block := stream.read(min(length, _BLOCK_BYTES))):
        block += b"" if block.endswith(b"\n") else stream.readline()
        length -= len(block)
        yield block.removesuffix(b"\n")


def split_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode each ``block`` into lines, with ``line_bytes`` and the zero-based index ``place``."""
    # ISO-8859-1 maps each byte to one character, so arbitrary bytes round-trip unchanged.
    lines = F.posexplode_outer(F.split(F.decode("block", "ISO-8859-1"), "\n"))
    lines_df = blocks_df.select(
        *blocks_df.drop("block").columns, lines.alias("place", "line_bytes")
    )
    return lines_df.withColumn("line_bytes", F.encode("line_bytes", "ISO-8859-1"))


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR byte left when a CRLF-terminated line is split on LF."""
    stripped = F.substring(line, 1, F.length(line) - 1)
    return F.when(F.substring(line, -1, 1) == b"\r", stripped).otherwise(line)
