"""Jobs that apply incremental updates to the base extract and track change history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import changes, layers
from firmroll.plans import stages
from firmroll.plans.inputs import (
    get_extract_fingerprint,
    raw_rows,
    read_updates,
    read_valid_rows,
)
from firmroll.plans.merged_gold import MergedGold
from firmroll.schema import QUARTER_END, REPORT_DAY, STATUS
from firmroll.sources.layout import repartition_for_parallelism
from firmroll.sources.parquet import write_layer
from firmroll.sources.snapshots import Snapshot
from firmroll.sources.storage import output_path
from firmroll.sources.tables import read_table


def merge_updates_into_gold(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Upsert updates into the gold layer, initializing it from the extract on the first run.

    An older version never overwrites a newer one, so updates can be replayed or arrive out of
    order. An interrupted merge leaves gold unchanged; a completed one compacts it into a plain
    table. Gold is fully reloaded if the extract has changed since the last load.
    """
    snapshot = Snapshot(spark, output_path(spark, output_dir, "gold_merged"))
    gold = MergedGold(snapshot, as_of)
    fingerprint = get_extract_fingerprint(spark, tables_dir)
    if snapshot.origin != fingerprint:
        snapshot.origin = fingerprint
        gold.load(repartition_for_parallelism(raw_rows(spark, tables_dir)))
        # On a reload, readers stay on the previous snapshot until the updates are reapplied.
        if not snapshot.number:
            snapshot.commit()
    gold.merge(read_updates(spark, tables_dir))
    gold.fold()
    snapshot.commit()
    return gold.read()


def changed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the columns that differ from the base extract for each updated establishment."""
    return changes.changed_fields(
        raw_rows(spark, tables_dir), read_updates(spark, tables_dir)
    )


def compare_extracts(
    spark: SparkSession, tables_dir: str, later_table: str = "later_establishments"
) -> DataFrame:
    """List the records added, changed or removed in a later full extract."""
    later_df = read_table(spark, tables_dir, later_table)
    return changes.diff_extracts(raw_rows(spark, tables_dir), later_df)


def status_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each establishment's status history (SCD Type 2), which a daily overwrite loses."""
    periods = changes.status_history(
        raw_rows(spark, tables_dir), read_updates(spark, tables_dir)
    )
    return write_layer(periods, output_path(spark, output_dir, "status_history")).rows


def month_end_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill counts by state and status as of each month end."""
    return changes.month_end_counts(
        raw_rows(spark, tables_dir), read_updates(spark, tables_dir)
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count monthly status transitions, such as closures, suspensions and reactivations."""
    return changes.count_transitions(
        raw_rows(spark, tables_dir), read_updates(spark, tables_dir), STATUS
    )


def moves_between_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count monthly relocations between states, which affect the per-state counts."""
    return changes.count_transitions(
        raw_rows(spark, tables_dir), read_updates(spark, tables_dir), "uf"
    )


def gold_on_past_day(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    day: date = QUARTER_END,
) -> DataFrame:
    """Write an end-of-day gold snapshot for a past date, to reproduce that day's reports."""
    raw_df = changes.get_registry_as_of(
        read_valid_rows(spark, tables_dir), read_updates(spark, tables_dir), day
    )
    path = output_path(spark, output_dir, "gold_on", day.isoformat())
    return stages.write_gold(layers.clean(raw_df), path, day).rows
