"""Parsing of delimited records into fields."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.text import is_full_match, count_occurrences

# Non-null in a parsed record if the input had too few or too many fields.
CORRUPT_RECORD_COLUMN = "_unfit"

# Spark's CSV parser fails on records with more fields than this.
_MAX_FIELDS = 20_480


@dataclass(frozen=True)
class Dialect:
    """File suffix and format options for headerless delimited files.

    A quoted field ends at its closing quote, or at the end of the record if unterminated.
    Inside it, ``escape`` marks a literal quote. If ``escape`` is not itself a quote, a field with
    doubled quotes and no separator is preserved verbatim, including its outer quotes.
    """

    suffix: str
    separator: str
    escape: str
    multiline: bool = False
    encoding: str = "ISO-8859-1"

    def parse(self, record: Column, names: Sequence[str]) -> Column:
        """Parse a ``prepared`` record into a struct of ``names`` plus ``CORRUPT_RECORD_COLUMN``."""
        options = {
            "sep": self.separator,
            "escape": self.escape,
            "charToEscapeQuoteEscaping": self.escape,
            "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        }
        return F.from_csv(
            record,
            ", ".join(f"{name} string" for name in (*names, CORRUPT_RECORD_COLUMN)),
            options,
        )

    def prepared(self, record: Column, num_columns: int) -> Column:
        """Rewrite the record so Spark parses it according to this dialect; most are unchanged.

        Spark's CSV parser fails on very wide records, treats a trailing opening quote as data,
        and preserves only some fields with doubled quotes verbatim.
        """
        needs_rewrite = F.octet_length(record) >= _MAX_FIELDS - 1
        needs_rewrite |= record.endswith(self.separator + '"') | (record == '"')
        if self.escape != '"':
            doubled_quote_pattern = f'""(?:{self._other}|(?<={self._other}""))'
            needs_rewrite |= record.contains('""') & record.rlike(doubled_quote_pattern)
        field_pattern = (
            f"{re.escape(self.separator)}((?:{self._quoted_field})?+{self._other}*+)"
        )
        fields = F.regexp_extract_all(
            F.concat(F.lit(self.separator), record), F.lit(field_pattern)
        )
        rewritten = F.transform(
            F.slice(fields, 1, num_columns + 1), self._prepared_field
        )
        return F.when(needs_rewrite, F.array_join(rewritten, self.separator)).otherwise(
            record
        )

    def field_count(self, record: Column) -> Column:
        """Count the fields in a record, ignoring separators inside quoted fields."""
        unquoted = F.regexp_replace(
            record, f"(?<!{self._other}){self._quoted_field}", ""
        )
        return count_occurrences(unquoted, self.separator) + 1

    def plainly_has(self, record: Column, num_fields: int) -> Column:
        """Check the field count faster than ``field_count``; only true without escape sequences."""
        separator = re.escape(self.separator)
        escape = re.escape(self.escape)
        pattern = f'(?:"[^"{escape}]*+"|[^"{separator}]*+)'
        return is_full_match(
            record, f"(?:{pattern}{separator}){{{num_fields - 1}}}{pattern}"
        )

    def _prepared_field(self, field: Column) -> Column:
        prepared = F.when(field == '"', '""')
        if self.escape != '"':
            text_pattern = f'[^"{re.escape(self.separator + self.escape)}]*+'
            escaped = F.replace(field, F.lit('"'), F.lit(self.escape + '"'))
            has_doubled_quotes = is_full_match(
                field, f'"(?:{text_pattern}"")++{text_pattern}"'
            )
            prepared = prepared.when(
                has_doubled_quotes, F.concat(F.lit('"'), escaped, F.lit('"'))
            )
        return prepared.otherwise(field)

    @property
    def _other(self) -> str:
        """Regex matching any character except the separator."""
        return f"[^{re.escape(self.separator)}]"

    @property
    def _quoted_field(self) -> str:
        if self.escape == '"':
            return r'"(?:[^"]++|"")*+(?:"|\z)'
        escape = re.escape(self.escape)
        return rf'"(?:[^"{escape}]++|{escape}(?s:.)|"")*+(?:"|{escape}?\z)'


# Quotes are backslash-escaped, and a newline always terminates the record.
COMMA = Dialect(".csv", ",", "\\")

# Quotes are escaped by doubling, and quoted fields may span multiple lines.
SEMICOLON = Dialect(".dsv", ";", '"', multiline=True)
