"""Read bronze files as a DataFrame of lines: ``file_name``, ``line_no`` and ``line_bytes``.

Lines come from a table that already has this schema or from a folder of text files. In both cases
large files are split across tasks, and downstream code works the same way. Lines exclude their
terminator, which in CSV files may be LF or CRLF.
"""

import io
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmroll.functions.delimited import COMMA
from firmroll.functions.measures import total
from firmroll.session import get_shuffle_partitions
from firmroll.sources.parquet import write_scratch
from firmroll.sources.tables import file_stream_reader
from firmroll.sources.task_files import (
    iter_line_blocks,
    list_files,
    open_file_system,
    split_blocks,
    strip_carriage_return,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = "file_name string, line_no bigint, line_bytes binary"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_MIN_TASK_BYTES = 32 * 1024**2

# Split size for hidden files, which Spark's reader skips.
HIDDEN_SPLIT_BYTES = 64 * 1024**2


class NoBronzeFile(FileNotFoundError):
    """No input files were found; continuing would overwrite valid layers with empty ones."""


def filter_by_suffix(lines: DataFrame, suffix: str) -> DataFrame:
    """Return the rows whose file name ends in ``suffix`` (case-sensitive)."""
    return lines.filter(F.col("file_name").endswith(suffix))


def has_files(lines: DataFrame, suffix: str) -> bool:
    """Return whether any file name ends in ``suffix``, stopping at the first match."""
    # ``isEmpty`` would launch a task for every split; ``take`` scans only until it finds a row.
    return bool(filter_by_suffix(lines, suffix).select("file_name").take(1))


def count_files(lines: DataFrame, suffix: str) -> int:
    """Count the distinct file names in ``lines`` that end in ``suffix``."""
    return filter_by_suffix(lines, suffix).select("file_name").distinct().count()


@dataclass(frozen=True)
class Folder:
    """The files in ``path`` whose names end in ``suffix``, including hidden files.

    ``hidden`` lists the files that Spark's reader would skip, or is None if there are none.
    """

    spark: SparkSession
    path: str
    suffix: str
    file_count: int
    size_bytes: int
    hidden: DataFrame | None = None

    @classmethod
    def listed(cls, spark: SparkSession, path: str, suffix: str = "") -> Self:
        """Create an instance from a folder listing, without opening any files."""
        is_hidden = F.col("file_name").rlike(r"\A[._]") & ~F.col("file_name").rlike(
            r"\A_.*="
        )
        files = write_scratch(
            filter_by_suffix(list_files(spark, path), suffix),
            "files",
            size_bytes=total("size_bytes"),
            hidden=F.count_if(is_hidden),
        )
        hidden_files = files.rows.filter(is_hidden) if files.counts["hidden"] else None
        return cls(
            spark,
            path,
            suffix,
            files.row_count,
            files.counts["size_bytes"],
            hidden_files,
        )

    def lines(self) -> DataFrame:
        """Read the lines without ``line_no``, which is not needed for loading.

        Spark packs only a few dozen files into a partition, however small they are. Partitions are
        coalesced to avoid the small files problem in every downstream layer.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(self.size_bytes // _MIN_TASK_BYTES, parallelism)
        return self._scan().select("file_name", "line_bytes").coalesce(num_partitions)

    def numbered_lines(self) -> DataFrame:
        """Read the lines with their line number within each file.

        A first scan counts the lines in each file split. A line's number is then its rank within
        its split plus the line count of the preceding splits, so no task has to read a whole file.
        """
        split_keys = ["file_name", "split_start"]
        lines = self._scan()
        file_window = Window.partitionBy("file_name").orderBy("split_start")
        offset = F.sum("count").over(file_window) - F.col("count")
        offsets = (
            lines.groupBy(*split_keys)
            .count()
            .select(*split_keys, offset.alias("offset"))
        )
        split_window = Window.partitionBy(*split_keys).orderBy("read_order")
        ranked_df = lines.withColumn("read_order", F.monotonically_increasing_id())
        ranked_df = ranked_df.withColumn("rank", F.row_number().over(split_window))
        line_no = (F.col("offset") + F.col("rank")).alias("line_no")
        return ranked_df.join(offsets, split_keys).select(
            "file_name", line_no, "line_bytes"
        )

    def line_stream(self) -> DataFrame:
        """Stream numbered lines from existing and newly arriving files.

        A single task reads and numbers each file, then its blocks are repartitioned for parsing.
        Streams cannot read hidden files, so this raises ``ValueError`` instead of skipping them.
        """
        if self.hidden is not None:
            raise ValueError(
                f"A stream cannot read {self.hidden.first().path}; rename it."
            )

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
                (file_system, path), file_name, line_no = (
                    open_file_system(uri),
                    uri.rpartition("/")[2],
                    1,
                )
                with io.BufferedReader(file_system.open_input_file(path)) as file:
                    for block in iter_line_blocks(file):
                        yield pa.record_batch(
                            [[file_name], [line_no], [block]],
                            ["file_name", "line_no", "block"],
                        )
                        line_no += block.count(b"\n") + 1

        reader = file_stream_reader(self.spark, _FILE_SCHEMA).option(
            "pathGlobFilter", f"*{self.suffix}"
        )
        files = reader.load(self.path, "binaryFile").select("path")
        blocks = files.mapInArrow(
            read_blocks, "file_name string, line_no bigint, block binary"
        )
        lines = _strip_line_endings(
            split_blocks(blocks.repartition("file_name", "line_no"))
        )
        return lines.withColumn("line_no", F.col("line_no") + F.col("place")).drop(
            "place"
        )

    def _scan(self) -> DataFrame:
        # The text source returns each line's bytes undecoded, regardless of encoding.
        text_df = self.spark.read.text(
            self.path, lineSep="\n", pathGlobFilter=f"*{self.suffix}"
        )
        escaped_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        lines = text_df.select(
            F.url_decode(escaped_name).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").cast("binary").alias("line_bytes"),
        )
        if self.hidden is not None:
            lines = lines.union(
                _read_hidden_file_lines(self.hidden).select(*lines.columns)
            )
        return _strip_line_endings(lines)


def _strip_line_endings(lines: DataFrame) -> DataFrame:
    """Strip trailing CRs in CSV only; the other dialect's parser needs them in multiline fields."""
    line = F.col("line_bytes")
    is_csv = F.col("file_name").endswith(COMMA.suffix)
    stripped_line = F.when(is_csv, strip_carriage_return(line)).otherwise(line)
    return lines.withColumn("line_bytes", stripped_line)


def _read_hidden_file_lines(files: DataFrame) -> DataFrame:
    """Read the listed files in splits, assigning each line to the split where it starts."""
    split_bytes = HIDDEN_SPLIT_BYTES

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, uri, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            file_system, path = open_file_system(uri)
            with io.BufferedReader(file_system.open_input_file(path)) as file:
                if start:
                    file.seek(start - 1)
                    file.readline()
                for block in iter_line_blocks(file, start + split_bytes - file.tell()):
                    yield pa.record_batch(
                        {
                            "file_name": [file_name],
                            "split_start": [start],
                            "block": [block],
                        }
                    )

    split_starts = F.explode(
        F.sequence(F.lit(0), "size_bytes", F.lit(split_bytes))
    ).alias("split_start")
    splits = files.select("file_name", "path", split_starts)
    repartitioned_df = splits.repartition(
        get_shuffle_partitions(files.sparkSession), "path", "split_start"
    )
    return split_blocks(
        repartitioned_df.mapInArrow(
            read_splits, "file_name string, split_start bigint, block binary"
        )
    )
