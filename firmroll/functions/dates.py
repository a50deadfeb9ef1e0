"""Column expressions for dates, ages and durations, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.text import is_full_match
from firmroll.schema import DAYS_PER_YEAR


def compact_date(text: Column | str) -> Column:
    """Parse a strict ``yyyyMMdd`` date; invalid input returns null instead of raising."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(is_full_match(text, "(?!0000)[0-9]{8}"), iso_date.try_cast("date"))


def age_in_days(opening_date: Column | str, as_of: date) -> Column:
    """Return the days from ``opening_date`` to ``as_of``; negative for dates after ``as_of``."""
    return F.datediff(F.lit(as_of), opening_date)


def age_in_years(opening_date: Column | str, as_of: date) -> Column:
    """Return the age in full 365-day years (no leap day adjustment); negative for future dates."""
    return F.floor(age_in_days(opening_date, as_of) / DAYS_PER_YEAR)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")
