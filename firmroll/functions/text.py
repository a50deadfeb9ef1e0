"""Tests and clean-ups for text columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accented capitals of Portuguese, each above the plain letter it folds to.
_ACCENTED = "ÀÁÂÃÄÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜ"
_UNACCENTED = "AAAAACEEEEIIIINOOOOOUUUU"

_ALPHANUMERIC_PATTERN = r"[\p{L}0-9]"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Whether the whole text matches; unlike with ``$``, a trailing line feed does not."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def extract_if_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """The text, or the non-empty ``group`` of it, if all of it matches; else null."""
    return empty_to_null(F.regexp_extract(text, rf"\A(?:{pattern})\z", group))


def is_digits(text: Column | str, length: int) -> Column:
    """Whether the text is exactly ``length`` ASCII digits; null for null."""
    return is_full_match(text, f"[0-9]{{{length}}}")


def extract_digits(text: Column | str) -> Column:
    """The ASCII digits of the text, in order."""
    return F.regexp_replace(text, "[^0-9]+", "")


def count_occurrences(text: Column | str, character: str) -> Column:
    """How often an ASCII character occurs in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def collapse_whitespace(text: Column | str, spaces: str = " ") -> Column:
    """The text with each run of ``spaces`` made one space, and none at either end."""
    return F.trim(F.regexp_replace(text, f"[{spaces}]+", " "))


def empty_to_null(text: Column | str) -> Column:
    """Null for the empty string, else the text."""
    return F.nullif(text, F.lit(""))


def ungarbled(text: Column | str) -> Column:
    """The text as it was meant, if its UTF-8 bytes were once read as Latin-1; else unchanged."""
    is_suspect = is_full_match(text, r"[\x00-\x7F]*+[\xC2\xC3][\x00-\xFF]*+")
    meant = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(is_suspect, meant), text)


def normalize_words(text: Column | str, without: Iterable[str] = ()) -> Column:
    """The words of the text in capitals without accents, except those in ``without``."""
    unmarked = F.translate(F.upper(text), _ACCENTED, _UNACCENTED)
    is_ascii = F.length(text) == F.octet_length(text)
    plain = F.when(is_ascii, F.upper(text)).otherwise(unmarked)
    word = f"{_ALPHANUMERIC_PATTERN}+"
    if unwanted := "|".join(without):
        word = f"(?<!{_ALPHANUMERIC_PATTERN})(?!(?:{unwanted})(?!{_ALPHANUMERIC_PATTERN})){word}"
    return F.regexp_extract_all(plain, F.lit(word), 0)


def all_not_null(names: Iterable[str]) -> Column:
    """Whether none of the columns is null, in the form that Parquet can test in the scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in names), F.lit(True))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """The names whose condition is true, in the given order, joined by commas."""
    return F.concat_ws(
        ",", *(F.when(holds, name) for name, holds in conditions.items())
    )


def quoted(name: str) -> str:
    """A name of a column, table or database as it is written in SQL."""
    return "`" + name.replace("`", "``") + "`"
