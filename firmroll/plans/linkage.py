"""Record linkage jobs that identify related companies."""

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import linkage, rollups
from firmroll.plans.inputs import read_valid_rows


def shared_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find registered addresses shared by multiple active companies."""
    return rollups.shared_addresses(read_valid_rows(spark, tables_dir))


def contact_groups(
    spark: SparkSession,
    tables_dir: str,
    most_companies: int = linkage.MAX_COMPANIES_PER_CONTACT,
) -> DataFrame:
    """Cluster companies linked directly or transitively by an email address or phone number.

    Contacts shared by more than ``most_companies`` companies are ignored, as they are assumed to
    be placeholders or to belong to an accountant.
    """
    return linkage.contact_groups(read_valid_rows(spark, tables_dir), most_companies)


def resolve_same_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match businesses across company numbers, allowing for name and street spelling variants."""
    return linkage.resolve_business_entities(read_valid_rows(spark, tables_dir))
