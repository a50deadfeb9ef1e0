"""Jobs that build the clean and gold layers from the raw layer and publish them."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators import kpis, layers, mart, profile
from firmroll.plans import stages
from firmroll.plans.inputs import (
    compute_gold_rows,
    has_csv_files,
    raw_rows,
    read_unnumbered_lines,
)
from firmroll.schema import REPORT_DAY
from firmroll.session import run_concurrently
from firmroll.sources.databases import Catalog, Target
from firmroll.sources.layout import rebalance_for_write, repartition_for_parallelism
from firmroll.sources.parquet import write_by_state, write_layer
from firmroll.sources.storage import join, materialize, output_path
from firmroll.sources.tables import read_table


def build_clean_layer(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows that have a company, state and municipality, filling nulls with defaults."""
    path = output_path(spark, output_dir, stages.CLEAN)
    return stages.write_clean(
        repartition_for_parallelism(raw_rows(spark, tables_dir)), path
    ).rows


def rejected_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows dropped by cleaning, recording their missing fields for auditing."""
    path = output_path(spark, output_dir, "quarantine", "rows")
    return write_layer(
        rebalance_for_write(layers.filter_rejected_rows(raw_rows(spark, tables_dir))),
        path,
    ).rows


def build_gold_layer(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Write the clean rows with full identifier, opening date, age on ``as_of`` and active flag."""
    clean_df = layers.clean(repartition_for_parallelism(raw_rows(spark, tables_dir)))
    return stages.write_gold(
        clean_df, output_path(spark, output_dir, stages.GOLD), as_of
    ).rows


def strict_opening_date_check(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Write gold only if every opening date can be parsed, and return the invalid values.

    An empty result means the check passed and gold was overwritten.
    """
    folder = output_path(spark, output_dir)
    return stages.write_gold_strictly(
        layers.clean(raw_rows(spark, tables_dir)),
        f"{folder}/{stages.GOLD}",
        f"{folder}/{stages.INVALID_OPENING_DATES}",
        as_of,
    ).report


def gold_partitioned_by_state(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Write gold partitioned by state and return control totals for the written data.

    Use ``read_by_state`` and ``overwrite_state_partition`` from ``sources.parquet`` to read or
    overwrite a single state.
    """
    path = output_path(spark, output_dir, "gold_by_state")
    return kpis.state_totals(
        write_by_state(compute_gold_rows(spark, tables_dir, as_of), path)
    )


def layer_partition_profile(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Write raw, clean and gold, and report their row counts, column counts and partition skew."""
    folder = output_path(spark, output_dir)
    layer_dfs = _build_layers(
        repartition_for_parallelism(raw_rows(spark, tables_dir)), as_of
    )
    writes = (
        partial(write_layer, df, f"{folder}/{name}") for name, df in layer_dfs.items()
    )
    profiles = (
        profile.profile_partitions(layer.rows)
        for layer in run_concurrently(spark, writes)
    )
    return _union_with_label("layer", dict(zip(layer_dfs, profiles)))


def publish_layer_tables(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
    target: Target | None = None,
) -> DataFrame:
    """Publish bronze, raw, clean and gold as tables, then read them back for control totals.

    Tables are published to the Spark catalog unless ``target`` specifies another destination, such
    as a relational database. Bronze is skipped if it has no CSV files. Clean and gold are each
    built from the previous layer's written output, so the extract is read only once.
    """
    folder = output_path(spark, output_dir, "tables")

    def write_extract_layers() -> list[str]:
        raw = write_layer(
            repartition_for_parallelism(raw_rows(spark, tables_dir)),
            join(folder, stages.RAW),
        )
        clean = stages.write_clean(raw.rows, join(folder, stages.CLEAN))
        stages.write_gold(clean.rows, join(folder, stages.GOLD), as_of)
        return [stages.RAW, stages.CLEAN, stages.GOLD]

    def write_bronze_layer() -> list[str]:
        if not has_csv_files(spark, tables_dir):
            return []
        stages.write_raw(
            read_unnumbered_lines(spark, tables_dir), join(folder, stages.BRONZE)
        )
        return [stages.BRONZE]

    names = [
        name
        for written in run_concurrently(
            spark, [write_bronze_layer, write_extract_layers]
        )
        for name in written
    ]
    target = target or Catalog(join(folder, "copies"))
    target.publish_stored(spark, {name: join(folder, name) for name in names})
    return measure_tables(spark, target, names)


def publish_registry_mart(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
    target: Target | None = None,
) -> DataFrame:
    """Publish gold as record, location, activity code and bridge tables, and return them joined."""
    target = target or Catalog(output_path(spark, output_dir, "mart"))
    gold_df = layers.gold(
        repartition_for_parallelism(raw_rows(spark, tables_dir)), as_of
    )
    records_df = materialize(mart.add_record_id(gold_df), "records")
    lookup_dfs = (
        read_table(spark, tables_dir, name) for name in ("municipalities", "activities")
    )
    tables = {
        mart.RECORDS: records_df,
        **mart.build_mart_tables(records_df, *lookup_dfs),
    }
    target.publish(spark, tables)
    return mart.denormalize_mart({name: target.read(spark, name) for name in tables})


def measure_tables(
    spark: SparkSession, target: Target, names: Sequence[str]
) -> DataFrame:
    """Read back each table and return row, column, null and company counts by ``table_name``."""
    totals = {
        name: profile.compute_control_totals(target.read(spark, name)) for name in names
    }
    return _union_with_label("table_name", totals)


def _build_layers(raw: DataFrame, as_of: date) -> dict[str, DataFrame]:
    clean_df = layers.clean(raw)
    return {
        stages.RAW: raw,
        stages.CLEAN: clean_df,
        stages.GOLD: layers.enrich(clean_df, as_of),
    }


def _union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading ``label_col`` column."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
