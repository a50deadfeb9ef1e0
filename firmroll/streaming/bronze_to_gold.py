"""Stream bronze lines and landed archives into the gold layer."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmroll.operators import layers, records
from firmroll.plans.inputs import line_stream
from firmroll.schema import REPORT_DAY
from firmroll.sources import archives, storage
from firmroll.sources.bronze import LINE_SCHEMA
from firmroll.sources.snapshots import Snapshot
from firmroll.sources.tables import stream_table
from firmroll.streaming.batches import apply_batches, checkpointed_writer

log = logging.getLogger(__name__)

_ROWS, _REJECTS = "rows", "rejects"
_LINEAGE_COLUMNS = ("archive_name", "member_no", "file_name", "line_no")


def stream_bronze_to_gold(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Append a gold row, with its source file and line number, for each new CSV line."""
    folder = storage.output_path(spark, output_dir, "gold_stream")
    start(line_stream(spark, tables_dir), folder, as_of).awaitTermination()
    return read(spark, folder)


def stream_archives_to_gold(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Append gold rows from each newly landed archive without extracting it to a directory.

    Each row includes its archive name, member number and name, and line number. Corrupt archives
    produce no rows; they are logged and can be listed with ``read_rejects``.
    """
    folder = storage.output_path(spark, output_dir, "gold_from_archives")
    archives_df = stream_table(spark, tables_dir, "landed_archives")
    start_archives(archives_df, folder, as_of).awaitTermination()
    return Snapshot(spark, folder).read(_ROWS)


def start_archives(
    archives_df: DataFrame,
    folder: str,
    as_of: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the archive query, committing each batch's gold rows and rejects atomically."""
    spark = archives_df.sparkSession
    tables = Snapshot(archives_df.sparkSession, folder)
    if _ROWS not in tables:
        empty_blocks_df = archives.read_csv_blocks(
            spark.read.schema(archives_df.schema).parquet()
        )
        tables.declare(_REJECTS, archives.broken_archives(empty_blocks_df).schema)
        empty_lines_df = archives.blocks_to_csv_lines(
            empty_blocks_df, tables.read(_REJECTS)
        )
        tables.declare(_ROWS, _to_gold(empty_lines_df, as_of).schema)
        tables.commit()

    def process_batch(tables: Snapshot, batch_df: DataFrame) -> None:
        blocks_df = archives.read_csv_blocks(batch_df).persist()
        prior_reject_count = tables.row_count(_REJECTS)
        try:
            rejects_df = tables.append(_REJECTS, archives.broken_archives(blocks_df))
            tables.append(
                _ROWS,
                _to_gold(archives.blocks_to_csv_lines(blocks_df, rejects_df), as_of),
            )
        finally:
            blocks_df.unpersist()
        if new_reject_count := tables.row_count(_REJECTS) - prior_reject_count:
            log.warning(
                "Skipped %d broken archives; see the rejects in %s.",
                new_reject_count,
                folder,
            )

    return apply_batches(archives_df, tables, process_batch, trigger_interval)


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``archive_name`` and ``error`` for each archive rejected by ``start_archives``."""
    return Snapshot(spark, folder).read(_REJECTS)


def start(
    lines_df: DataFrame, folder: str, as_of: date, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the stateless, shuffle-free query. The file sink's log ensures exactly-once output."""
    writer = checkpointed_writer(_to_gold(lines_df, as_of), folder, trigger_interval)
    return writer.format("parquet").start(storage.join(folder, _ROWS))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gold rows written so far."""
    # Use an explicit schema because there may be no files to infer it from yet.
    schema = _to_gold(spark.read.schema(LINE_SCHEMA).parquet(), REPORT_DAY).schema
    return spark.read.schema(schema).parquet(storage.join(folder, _ROWS))


def _to_gold(lines_df: DataFrame, as_of: date) -> DataFrame:
    lineage_columns = [name for name in _LINEAGE_COLUMNS if name in lines_df.columns]
    return layers.gold(
        records.parse(lines_df, keep=lineage_columns).drop("malformed"), as_of
    )
