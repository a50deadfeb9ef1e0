"""Normalization of trade names, postal codes, phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.text import (
    extract_digits,
    empty_to_null,
    extract_if_matches,
    collapse_whitespace,
)


def trade_name(name: Column | str) -> Column:
    """Uppercase the name and collapse its spaces; return null if the result is empty."""
    return empty_to_null(F.upper(collapse_whitespace(name, " \N{NO-BREAK SPACE}")))


def postal_code(code: Column | str) -> Column:
    """Normalize to eight digits, padding at most one leading zero; null if invalid or all zeros."""
    return F.lpad(
        extract_if_matches(extract_digits(code), r"(?!0+\z)[0-9]{7,8}"), 8, "0"
    )


def normalize_phone(area_code: Column | str, number: Column | str) -> Column:
    """Return a two-digit area code plus eight or nine digits; null if invalid or all zeros."""
    return F.concat(
        extract_if_matches(extract_digits(area_code), "0*([1-9][0-9])", group=1),
        extract_if_matches(extract_digits(number), r"(?!0+\z)[0-9]{8,9}"),
    )


def normalize_email(address: Column | str) -> Column:
    """Trim and lowercase the address for matching; return null if it has no ``@``."""
    return F.when(F.contains(address, F.lit("@")), F.lower(F.trim(address)))


def email(address: Column | str) -> Column:
    """Return the normalized address if it passes a basic format check, otherwise null."""
    return F.lower(extract_if_matches(F.trim(address), r"[^ @]+@[^ @.]*\.[^ @]*"))
