"""Reporting jobs for establishment counts, geography, age and economic activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import activities, kpis, lifecycle, rollups
from firmroll.plans import stages
from firmroll.plans.inputs import compute_gold_rows, read_valid_rows
from firmroll.schema import EXTRACT_DAY, REPORT_DAY
from firmroll.sources.csv_files import write_csv
from firmroll.sources.layout import rebalance_for_write
from firmroll.sources.storage import output_path
from firmroll.sources.tables import read_table


def kpi_summary_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Write the key/value summary: counts by status, mean age, top activities and peak year."""
    path = output_path(spark, output_dir, stages.SUMMARY)
    return stages.write_summary(compute_gold_rows(spark, tables_dir, as_of), path)


def state_count_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write establishment counts per state in descending order and return them with their rank."""
    path = output_path(spark, output_dir, stages.STATE_COUNTS)
    return kpis.with_state_rank(
        stages.write_state_counts(read_valid_rows(spark, tables_dir), path)
    )


def kpis_by_state(
    spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute counts by status, mean age, peak opening year and top activity for each state."""
    return kpis.summarize_by_state(compute_gold_rows(spark, tables_dir, as_of))


def openings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total and still-active establishments by opening year, and flag the peak year."""
    return kpis.openings_by_year(compute_gold_rows(spark, tables_dir))


def age_distribution(
    spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count establishments by age in years and status."""
    return kpis.age_distribution(compute_gold_rows(spark, tables_dir, as_of))


def monthly_openings_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count openings and closures per state and month, with the running net total."""
    return lifecycle.compute_monthly_flows(compute_gold_rows(spark, tables_dir))


def cohort_survival(
    spark: SparkSession, tables_dir: str, observed_until: date = EXTRACT_DAY
) -> DataFrame:
    """Compute 1-, 2-, 5- and 10-year survival rates for each opening-year cohort."""
    return lifecycle.cohort_survival(
        compute_gold_rows(spark, tables_dir), observed_until
    )


def geography_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count establishments and companies at municipality, state and national level."""
    municipalities = read_table(spark, tables_dir, "municipalities")
    return rollups.aggregate_by_geography(
        read_valid_rows(spark, tables_dir), municipalities
    )


def company_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate establishments by company: branches, head office, coverage and first opening."""
    return rollups.aggregate_by_company(compute_gold_rows(spark, tables_dir))


def top_activities(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Rank the most common primary activities, with their descriptions and shares."""
    activity_lookup = read_table(spark, tables_dir, "activities")
    return activities.top_activities(
        read_valid_rows(spark, tables_dir), activity_lookup, limit
    )


def top_activities_by_municipality(
    spark: SparkSession, tables_dir: str, limit: int = 3
) -> DataFrame:
    """Rank each municipality's top activities and compare their local and national shares."""
    return activities.leading_by_municipality(read_valid_rows(spark, tables_dir), limit)


def secondary_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each activity as primary and as secondary; primary codes alone undercount many."""
    activity_lookup = read_table(spark, tables_dir, "activities")
    return activities.primary_and_secondary_counts(
        read_valid_rows(spark, tables_dir), activity_lookup
    )


def activity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of activities that are registered together and compute their lift."""
    return activities.co_occurrence(read_valid_rows(spark, tables_dir))


def export_active_by_activity(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    division: str = "56",
) -> DataFrame:
    """Export the active establishments of one division (food service by default) as CSV."""
    active_df = activities.active_in_division(
        compute_gold_rows(spark, tables_dir), division
    )
    return write_csv(
        rebalance_for_write(active_df),
        output_path(spark, output_dir, "active_by_activity"),
    )
