"""Streaming update counts per day and state, including rejected and late updates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmroll.functions.measures import count_rows, is_active, sum_columns
from firmroll.operators.changes import is_valid_update
from firmroll.schema import NOT_INFORMED
from firmroll.sources.snapshots import Snapshot
from firmroll.sources.storage import output_path
from firmroll.sources.tables import stream_table
from firmroll.streaming.batches import apply_batches, deduplicate_stream

# An update is late if the delay between extraction and first arrival exceeds this threshold.
LATE_AFTER = timedelta(hours=24)

_COUNTS_TABLE = "counts"
_COUNTS_SCHEMA = "extract_day date, uf string, updates bigint, rejected bigint, active bigint, late bigint"
_GROUP_KEY = ("extract_day", "uf")
_FLAGS = ("rejected", "active", "late")


def stream_daily_intake(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count new updates by extraction date and state, including rejected and late counts."""
    folder = output_path(spark, output_dir, "daily_intake")
    start(
        stream_table(spark, tables_dir, "establishment_updates"), folder
    ).awaitTermination()
    return read(spark, folder)


def start(
    updates_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts deduplicated updates.

    Duplicates can arrive at any time, so a few bytes per update stay in the state store.
    """
    tables = Snapshot(updates_df.sparkSession, folder)
    if _COUNTS_TABLE not in tables:
        tables.declare(_COUNTS_TABLE, _COUNTS_SCHEMA)
        tables.commit()
    facts = updates_df.select(
        "update_id",
        F.to_date("extracted_at").alias("extract_day"),
        F.coalesce("uf", F.lit(NOT_INFORMED)).alias("uf"),
        (~is_valid_update()).alias("rejected"),
        (is_valid_update() & is_active()).alias("active"),
        (F.col("received_at") - F.col("extracted_at") > LATE_AFTER).alias("late"),
    )
    return apply_batches(
        deduplicate_stream(facts), tables, _add_counts, trigger_interval
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts accumulated so far."""
    return Snapshot(spark, folder).read(_COUNTS_TABLE)


def _add_counts(tables: Snapshot, facts: DataFrame) -> None:
    flag_counts = (F.count_if(flag).alias(flag) for flag in _FLAGS)
    batch_counts_df = facts.groupBy(*_GROUP_KEY).agg(
        count_rows().alias("updates"), *flag_counts
    )
    counts_df = tables.read(_COUNTS_TABLE).unionByName(batch_counts_df)
    tables.replace(
        _COUNTS_TABLE,
        counts_df.groupBy(*_GROUP_KEY).agg(*sum_columns("updates", *_FLAGS)),
    )
