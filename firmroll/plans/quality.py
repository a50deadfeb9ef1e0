"""Jobs that run data quality checks on the extract's raw values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import quality
from firmroll.plans.inputs import raw_rows, read_valid_rows
from firmroll.schema import REPORT_DAY
from firmroll.sources.tables import read_table


def raw_quality_report(
    spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count the raw rows that violate each basic rule for keys, codes and dates."""
    return quality.count_rule_violations(
        raw_rows(spark, tables_dir), quality.basic_rules(as_of)
    )


def invalid_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List rows whose identifier is incomplete, is malformed or has invalid check digits."""
    return quality.invalid_identifiers(read_valid_rows(spark, tables_dir))


def repeated_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List establishments with multiple rows, distinguishing exact duplicates from conflicts."""
    return quality.repeated_identifiers(read_valid_rows(spark, tables_dir))


def unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List municipality and activity codes missing from or inconsistent with the lookup tables."""
    return quality.unknown_codes(
        read_valid_rows(spark, tables_dir),
        read_table(spark, tables_dir, "municipalities"),
        read_table(spark, tables_dir, "activities"),
    )


def standardize_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize each row's trade name, postal code, phone number and email address."""
    return quality.standard_contacts(read_valid_rows(spark, tables_dir))
