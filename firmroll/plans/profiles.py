"""Jobs that profile a table's columns: nulls, sizes, statistics and frequent values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import profile, sketches
from firmroll.plans import stages
from firmroll.plans.inputs import (
    compute_gold_rows,
    raw_rows,
    read_input_table,
    read_updates,
    read_valid_rows,
)
from firmroll.schema import REPORT_DAY
from firmroll.sources.storage import output_path


def profile_gold_layer(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Write the gold profile: each column's type, null count and size, plus numeric statistics."""
    path = output_path(spark, output_dir, stages.PROFILE)
    return stages.write_profile(compute_gold_rows(spark, tables_dir, as_of), path).rows


def numeric_stats_long(
    spark: SparkSession, tables_dir: str, table: str = "stage_runs"
) -> DataFrame:
    """Return the count, mean, stddev, min and max of each numeric column in long format."""
    return profile.compute_numeric_statistics(
        read_input_table(spark, tables_dir, table)
    )


def completeness_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report populated versus default-filled values in the clean layer, by state and column."""
    return profile.completeness_by_state(read_valid_rows(spark, tables_dir))


def column_top_values(
    spark: SparkSession, tables_dir: str, limit: int = 5
) -> DataFrame:
    """List the most frequent values of each raw column to reveal placeholders and hot keys."""
    return profile.get_top_values(raw_rows(spark, tables_dir), limit)


def null_share_drift(
    spark: SparkSession, tables_dir: str, tolerance_percent: int = 10
) -> DataFrame:
    """Flag columns whose null rate in a month's updates drifted from that of the base extract."""
    return profile.detect_null_rate_drift(
        raw_rows(spark, tables_dir), read_updates(spark, tables_dir), tolerance_percent
    )


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column without shuffling the values."""
    return sketches.estimate_distinct_counts(raw_rows(spark, tables_dir))


def approx_age_quantiles(
    spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Estimate six percentiles of each state's establishment ages, in days."""
    return sketches.estimate_age_quantiles(
        compute_gold_rows(spark, tables_dir, as_of), as_of
    )


def approx_frequent_contacts(
    spark: SparkSession, tables_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find high-frequency email addresses, which indicate placeholders or accountants."""
    return sketches.find_frequent_emails(read_valid_rows(spark, tables_dir), one_in)
