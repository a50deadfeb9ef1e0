"""Incrementally maintain the current records and the per-state KPI report as updates arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmroll.functions.measures import sum_columns
from firmroll.operators import sieve
from firmroll.operators.changes import filter_valid_updates
from firmroll.operators.skew import salted_join
from firmroll.plans.inputs import get_extract_fingerprint, raw_rows
from firmroll.plans.merged_gold import MergedGold
from firmroll.schema import IDENTIFIER, REPORT_DAY, VERSION_COLUMNS
from firmroll.sources.layout import repartition_for_parallelism
from firmroll.sources.snapshots import Snapshot
from firmroll.sources.storage import output_path
from firmroll.sources.tables import stream_table
from firmroll.streaming.batches import apply_batches

_REPORT, _INDEX = "report", "index"


def stream_state_kpis(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Upsert new updates into the current records and refresh the counts per state."""
    folder = output_path(spark, output_dir, "state_kpis")
    updates_df = stream_table(spark, tables_dir, "establishment_updates")
    base = repartition_for_parallelism(raw_rows(spark, tables_dir))
    fingerprint = get_extract_fingerprint(spark, tables_dir)
    start(base, updates_df, folder, as_of, origin=fingerprint).awaitTermination()
    return read(spark, folder)


def start(
    base: DataFrame,
    updates_df: DataFrame,
    folder: str,
    as_of: date,
    trigger_interval: str | None = None,
    origin: str | None = None,
) -> StreamingQuery:
    """Load ``base`` on the first run, then stream ``updates_df``.

    The report is updated incrementally: each batch adds the rows it writes and subtracts the rows
    they replace. Replaced rows are looked up in a narrow index, so the records are never scanned.
    The records, index and report are committed atomically to keep them consistent.

    Restarting with a different ``origin`` raises ``ExtractChangedError``.
    """
    tables = Snapshot(base.sparkSession, folder)
    tables.require_origin(origin)
    if _REPORT not in tables:
        initial_df = MergedGold(tables, as_of).load(base)
        tables.replace(_INDEX, _build_index_rows(initial_df), IDENTIFIER)
        tables.replace(
            _REPORT, _aggregate_state_totals(_weighted_counts(initial_df, F.lit(1)))
        )
        tables.commit()

    def upsert_batch(tables: Snapshot, batch_df: DataFrame) -> None:
        current_df = _get_latest_index_rows(
            tables, filter_valid_updates(batch_df).select(*IDENTIFIER)
        )
        upserted_df = MergedGold(tables, as_of).merge(
            batch_df, current_df.dropna(subset="update_id")
        )
        replaced_df = salted_join(
            current_df, upserted_df.select(*IDENTIFIER), IDENTIFIER, "left_semi"
        )
        deltas_df = _weighted_counts(upserted_df, F.lit(1)).union(
            _weighted_counts(replaced_df, -F.col("count"))
        )
        tables.replace(
            _REPORT, _aggregate_state_totals(tables.read(_REPORT).union(deltas_df))
        )
        tables.append(_INDEX, _build_index_rows(upserted_df))

    return apply_batches(updates_df, tables, upsert_batch, trigger_interval)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current ``establishments``, ``active`` and ``updated`` counts per state."""
    return Snapshot(spark, folder).read(_REPORT)


def read_records(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Return the current gold records that the report aggregates."""
    return MergedGold(Snapshot(spark, folder), as_of).read()


def _build_index_rows(gold: DataFrame) -> DataFrame:
    """Reduce updatable rows to the columns the report needs, with a ``count`` of occurrences."""
    return (
        filter_valid_updates(gold)
        .groupBy(*IDENTIFIER, *VERSION_COLUMNS, "uf", "ativo")
        .count()
    )


def _get_latest_index_rows(tables: Snapshot, keys_df: DataFrame) -> DataFrame:
    """Return the latest index rows for the keys in ``keys_df``, plus any false positives."""
    key = F.struct(*IDENTIFIER)
    candidates_df = sieve.bloom_filter_candidates(
        tables.read_around(_INDEX, keys_df), key, keys_df.select(key)
    )
    version_window = Window.partitionBy(*IDENTIFIER).orderBy(
        *map(F.desc, VERSION_COLUMNS)
    )
    return candidates_df.withColumn("rank", F.rank().over(version_window)).filter(
        "rank = 1"
    )


def _weighted_counts(gold: DataFrame, weight: Column) -> DataFrame:
    return gold.select(
        "uf",
        weight.alias("establishments"),
        F.when(F.col("ativo"), weight).alias("active"),
        F.when(F.col("update_id").isNotNull(), weight).alias("updated"),
    )


def _aggregate_state_totals(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("uf").agg(
        *sum_columns("establishments", "active", "updated")
    )
    return totals_df.filter(F.col("establishments") > 0)
