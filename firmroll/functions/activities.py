"""Column expressions for seven-digit activity codes, whose first two digits are the division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.text import is_digits

CODE_LENGTH = 7
DIVISION_LENGTH = 2

_LISTED_CODE_PATTERN = rf"(?:\A|,) *([0-9]{{{CODE_LENGTH}}}) *(?=,|\z)"


def primary_code() -> Column:
    """Return the primary activity code if the raw value is well formed, otherwise null."""
    code = F.col("cnae_fiscal_principal")
    return F.when(is_digits(code, CODE_LENGTH), code)


def division_code(code: Column | str) -> Column:
    """Extract the division (line of business) from an activity code."""
    return F.substring(code, 1, DIVISION_LENGTH)


def secondary_items() -> Column:
    """Return the distinct, trimmed, non-empty secondary activities, including malformed ones."""
    items = F.split(F.trim(F.coalesce("cnae_fiscal_secundaria", F.lit(""))), " *, *")
    return F.array_remove(F.array_distinct(items), "")


def secondary_codes() -> Column:
    """Return the distinct well-formed secondary codes; may be empty, never null."""
    return _extract_codes(F.coalesce("cnae_fiscal_secundaria", F.lit("")))


def all_codes() -> Column:
    """Return the distinct well-formed primary and secondary codes; may be empty, never null."""
    return _extract_codes(F.concat_ws(",", primary_code(), "cnae_fiscal_secundaria"))


def _extract_codes(raw_codes: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(raw_codes, F.lit(_LISTED_CODE_PATTERN), 1)
    )
