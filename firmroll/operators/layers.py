"""Transformations from the raw layer to the clean and gold layers."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.dates import age_in_years, compact_date
from firmroll.functions.identifiers import full_identifier
from firmroll.functions.measures import count_rows, is_active
from firmroll.functions.text import (
    all_not_null,
    is_digits,
    is_full_match,
    concat_matching_names,
)
from firmroll.schema import DEFAULTS, REQUIRED_COLUMNS


def filter_valid_rows(
    raw: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Keep rows with no nulls in the ``required`` columns. Empty strings count as non-null."""
    return raw.filter(all_not_null(required))


def filter_rejected_rows(
    raw: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return rows ``filter_valid_rows`` drops, listing null required columns in ``missing``."""
    missing = concat_matching_names({name: F.col(name).isNull() for name in required})
    return raw.filter(~all_not_null(required)).withColumn("missing", missing)


def clean(
    raw: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    defaults: Mapping[str, str] = DEFAULTS,
) -> DataFrame:
    """Keep valid rows and fill nulls with ``defaults``, without trimming or deduplicating."""
    return filter_valid_rows(raw, required).fillna(dict(defaults))


def enrich(df: DataFrame, as_of: date) -> DataFrame:
    """Add the full identifier, the opening date, the age on ``as_of`` and the active flag."""
    parsed = df.withColumns(
        {
            "cnpj_completo": full_identifier(),
            "data_abertura": compact_date("data_inicio_atividade"),
        }
    )
    return with_age(parsed, as_of).withColumn("ativo", is_active())


def with_age(df: DataFrame, as_of: date) -> DataFrame:
    """Add the age in years on ``as_of``, computed from the ``data_abertura`` column."""
    return df.withColumn("idade_em_anos", age_in_years("data_abertura", as_of))


def gold(raw: DataFrame, as_of: date) -> DataFrame:
    """Build the gold layer by cleaning and enriching raw rows in one pass."""
    return enrich(clean(raw), as_of)


def has_invalid_opening_date() -> Column:
    """Check whether an enriched row has a non-null opening date that failed to parse."""
    return F.col("data_inicio_atividade").isNotNull() & F.col("data_abertura").isNull()


def unreadable_openings(enriched: DataFrame) -> DataFrame:
    """Return each invalid opening date with its error type, row count and an example company."""
    error_type = (
        F.when(is_full_match("bad_value", "0+"), "placeholder")
        .when(is_digits("bad_value", 8), "impossible")
        .otherwise("malformed")
    )
    return (
        enriched.filter(has_invalid_opening_date())
        .groupBy(F.col("data_inicio_atividade").alias("bad_value"))
        .agg(
            count_rows().alias("row_count"), F.min("cnpj_basico").alias("first_company")
        )
        .select("bad_value", error_type.alias("kind"), "row_count", "first_company")
    )
