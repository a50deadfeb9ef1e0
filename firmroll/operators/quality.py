"""Data quality checks on raw values: validation rules, identifiers, duplicates and lookup codes."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions import contacts, identifiers
from firmroll.functions.activities import CODE_LENGTH, secondary_items
from firmroll.functions.dates import compact_date
from firmroll.functions.evaluation import evaluate_columns_once
from firmroll.functions.measures import count_rows
from firmroll.functions.text import all_not_null, is_digits, concat_matching_names
from firmroll.operators.skew import salted_join
from firmroll.schema import COLUMNS, IDENTIFIER, REQUIRED_COLUMNS, STATUS, STATUSES
from firmroll.sources.storage import materialize


def basic_rules(as_of: date) -> dict[str, Column]:
    """Return each rule's violation condition for raw rows; a null result is not a violation."""
    status = F.col(STATUS)
    raw_opening_date = F.col("data_inicio_atividade")
    opening_date = compact_date(raw_opening_date)
    return {
        "missing_required": ~all_not_null(REQUIRED_COLUMNS),
        "bad_identifier": ~identifiers.is_well_formed(),
        "bad_status": status.isNull() | ~status.isin(*STATUSES),
        "missing_opening": raw_opening_date.isNull(),
        "bad_opening": raw_opening_date.isNotNull() & opening_date.isNull(),
        "future_opening": opening_date > F.lit(as_of),
        "status_before_opening": compact_date("data_situacao_cadastral") < opening_date,
        "bad_activity": ~is_digits("cnae_fiscal_principal", CODE_LENGTH),
        "bad_cep": ~is_digits("cep", 8),
    }


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows that violate each rule in a single scan; a row can violate several rules."""
    flags_df = df.select([condition.alias(name) for name, condition in rules.items()])
    failure_counts = (F.count_if(name).alias(name) for name in rules)
    counts_df = flags_df.agg(count_rows().alias("total_rows"), *failure_counts)
    return counts_df.unpivot(
        "total_rows", list(rules), "rule_name", "failed_rows"
    ).select(
        "rule_name",
        "failed_rows",
        "total_rows",
        F.try_divide("failed_rows", "total_rows").alias("failed_share"),
    )


def invalid_identifiers(df: DataFrame) -> DataFrame:
    """Return rows whose identifier is incomplete, malformed or has incorrect check digits."""
    well_formed = F.col("well_formed")
    number = F.col("number")
    ids_df = df.select(*IDENTIFIER, identifiers.is_well_formed().alias("well_formed"))
    base_number = F.when(
        well_formed, F.concat(*IDENTIFIER[:2]).cast("bigint")
    ).otherwise(0)
    ids_df = ids_df.withColumn("number", base_number)
    for weights in identifiers.CHECK_WEIGHTS:
        ids_df = ids_df.withColumn(
            "number", identifiers.append_check_digit(number, weights)
        )
    expected_digits = F.when(well_formed, F.lpad((number % 100).cast("string"), 2, "0"))
    checked_df = ids_df.select(
        *IDENTIFIER, evaluate_columns_once(expected_dv=expected_digits)
    )

    is_valid = F.coalesce(F.col("expected_dv") == F.col("cnpj_dv"), F.lit(False))
    failure_reason = (
        F.when(~all_not_null(IDENTIFIER), "incomplete")
        .when(F.col("expected_dv").isNull(), "format")
        .otherwise("check_digits")
    )
    return checked_df.filter(~is_valid).select(
        *IDENTIFIER,
        identifiers.full_identifier().alias("cnpj_completo"),
        failure_reason.alias("problem"),
        "expected_dv",
    )


def repeated_identifiers(df: DataFrame) -> DataFrame:
    """Return each duplicated complete identifier with its version count and differing columns.

    Duplicates are rare, so they are detected on the identifier alone, and only their rows are
    compared column by column.
    """
    complete_df = df.filter(all_not_null(IDENTIFIER))
    duplicate_ids_df = (
        complete_df.groupBy(*IDENTIFIER)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    duplicates_df = salted_join(
        complete_df, materialize(duplicate_ids_df, "repeated"), IDENTIFIER, "left_semi"
    )
    versions_df = duplicates_df.groupBy(*COLUMNS).agg(count_rows().alias("copies"))

    def has_conflict(name: str) -> Column:
        return F.expr(
            f"min({name}) != max({name}) OR count({name}) BETWEEN 1 AND count(1) - 1"
        )

    differing_cols = concat_matching_names(
        {name: has_conflict(name) for name in COLUMNS if name not in IDENTIFIER}
    )
    return versions_df.groupBy(*IDENTIFIER).agg(
        F.sum("copies").alias("row_count"),
        count_rows().alias("versions"),
        differing_cols.alias("differing_columns"),
    )


def unknown_codes(
    df: DataFrame, municipalities_df: DataFrame, activities_df: DataFrame
) -> DataFrame:
    """Find codes missing from the lookup tables and municipalities with a mismatched state.

    The lookup tables are small enough for Spark to broadcast, so only invalid codes are shuffled.
    """
    codes = F.concat(F.array("municipio", "cnae_fiscal_principal"), secondary_items())
    codes_df = df.select("cnpj_basico", "uf", F.posexplode(codes).alias("slot", "code"))
    codes_df = codes_df.filter(F.col("code").isNotNull()).withColumn(
        "is_place", F.col("slot") == 0
    )
    municipality_codes_df = municipalities_df.select("municipio", F.lit(True), "uf")
    activity_codes_df = activities_df.select("cnae", F.lit(False), F.lit(None))
    lookup_df = municipality_codes_df.union(activity_codes_df).toDF(
        "code", "is_place", "listed_uf"
    )

    is_unmatched = F.col("listed").isNull()
    failure_reason = (
        F.when(is_unmatched & F.col("is_place"), "municipality")
        .when(is_unmatched & (F.col("slot") == 1), "primary_activity")
        .when(is_unmatched, "secondary_activity")
        .when(F.col("listed_uf") != F.col("uf"), "state")
    )
    joined_df = codes_df.join(
        lookup_df.withColumn("listed", F.lit(True)), ["code", "is_place"], "left"
    )
    invalid_df = joined_df.withColumn("problem", failure_reason).filter(
        F.col("problem").isNotNull()
    )
    return invalid_df.groupBy("problem", "code").agg(
        count_rows().alias("row_count"),
        F.count_distinct("cnpj_basico").alias("companies"),
    )


def standard_contacts(df: DataFrame) -> DataFrame:
    """Normalize the trade name, postal code, phone and email; invalid values become null."""
    return df.select(
        *IDENTIFIER,
        contacts.trade_name("nome_fantasia").alias("trade_name"),
        contacts.postal_code("cep").alias("postal_code"),
        contacts.normalize_phone("ddd_1", "telefone_1").alias("phone"),
        contacts.email("correio_eletronico").alias("email"),
    )
