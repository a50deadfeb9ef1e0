"""Streaming health monitoring for the daily job, per feed and stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmroll.functions.measures import count_rows, sum_columns
from firmroll.operators.monitoring import ATTEMPT_ORDER
from firmroll.operators.skew import salted_join
from firmroll.plans.inputs import stream_attempts
from firmroll.sources.snapshots import Snapshot
from firmroll.sources.storage import output_path
from firmroll.streaming.batches import apply_batches, deduplicate_stream

_BOARD, _OPEN_FAILURES = "board", "open_failures"
_STAGE_KEY = ["feed", "task"]


def stream_run_monitor(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each stage's totals, last success and subsequent failures from new attempts."""
    folder = output_path(spark, output_dir, "run_monitor")
    start(stream_attempts(spark, tables_dir), folder).awaitTermination()
    return read(spark, folder)


def start(
    attempts: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start monitoring a stream of ``schema.ATTEMPT_SCHEMA`` rows, ignoring duplicates."""
    projected_df = attempts.select(*_STAGE_KEY, *ATTEMPT_ORDER, "fim", "registros")
    tables = Snapshot(attempts.sparkSession, folder)
    if _BOARD not in tables:
        partials_df = _attempts_to_totals(projected_df)
        tables.declare(_OPEN_FAILURES, _select_failures(partials_df).schema)
        tables.declare(
            _BOARD,
            _build_stage_status(
                _aggregate_totals(partials_df), _select_failures(partials_df)
            ).schema,
        )
        tables.commit()
    return apply_batches(
        deduplicate_stream(projected_df), tables, _merge_attempts, trigger_interval
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current status of each feed and stage."""
    return (
        Snapshot(spark, folder)
        .read(_BOARD)
        .select(
            *_STAGE_KEY,
            "attempts",
            "failed",
            F.col("last.run_id").alias("last_run_id"),
            F.col("success.fim").alias("last_success"),
            F.col("success.registros").alias("last_records"),
            "open_failures",
        )
    )


def _merge_attempts(tables: Snapshot, attempts: DataFrame) -> None:
    """Merge a batch of attempts into the stage status and open failures tables.

    The last success only moves forward, so failures that precede it can be safely dropped.
    """
    partials_df = _attempts_to_totals(attempts).persist()
    try:
        totals_df = _aggregate_totals(
            tables.read(_BOARD).drop("open_failures").unionByName(partials_df)
        )
        successes_df = totals_df.select(
            *_STAGE_KEY, F.col("success.place").alias("succeeded")
        )
        failures_df = tables.read(_OPEN_FAILURES).unionByName(
            _select_failures(partials_df)
        )
        is_open = F.col("succeeded").isNull() | (F.col("last") > F.col("succeeded"))
        open_failures = (
            salted_join(failures_df, successes_df, _STAGE_KEY)
            .filter(is_open)
            .drop("succeeded")
        )
        tables.replace(
            _BOARD,
            _build_stage_status(
                totals_df, tables.replace(_OPEN_FAILURES, open_failures)
            ),
        )
    finally:
        partials_df.unpersist()


def _attempts_to_totals(attempts: DataFrame) -> DataFrame:
    """Convert each attempt to a partial aggregate that can be merged into its stage's totals."""
    sort_key = F.struct(*ATTEMPT_ORDER)
    is_failed = F.col("fim").isNull()
    return attempts.select(
        *_STAGE_KEY,
        F.lit(1).alias("attempts"),
        is_failed.cast("int").alias("failed"),
        sort_key.alias("last"),
        F.when(~is_failed, F.struct(sort_key.alias("place"), "fim", "registros")).alias(
            "success"
        ),
    )


def _aggregate_totals(partials_df: DataFrame) -> DataFrame:
    latest_exprs = (F.max(name).alias(name) for name in ("last", "success"))
    return partials_df.groupBy(*_STAGE_KEY).agg(
        *sum_columns("attempts", "failed"), *latest_exprs
    )


def _select_failures(partials_df: DataFrame) -> DataFrame:
    return partials_df.filter(F.col("success").isNull()).select(*_STAGE_KEY, "last")


def _build_stage_status(totals_df: DataFrame, open_failures: DataFrame) -> DataFrame:
    failure_counts_df = open_failures.groupBy(*_STAGE_KEY).agg(
        count_rows().alias("open_failures")
    )
    return totals_df.join(failure_counts_df, _STAGE_KEY, "left").fillna(
        {"open_failures": 0}
    )
