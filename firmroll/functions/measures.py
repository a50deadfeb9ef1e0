"""Reusable column expressions for report aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.schema import ACTIVE, STATUS


def is_active() -> Column:
    """Check whether the status equals the active code; null if the status is null."""
    return F.col(STATUS) == ACTIVE


def count_rows() -> Column:
    """Count all rows in a group, including those with nulls."""
    return F.count(F.lit(1))


def count_by_status() -> list[Column]:
    """Count ``establishments``, broken down by ``active``, ``inactive`` and ``unknown_status``."""
    return [
        count_rows().alias("establishments"),
        F.count_if(is_active()).alias("active"),
        F.count_if(~is_active()).alias("inactive"),
        F.count_if(is_active().isNull()).alias("unknown_status"),
    ]


def total(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(count), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each named count column, keeping its name."""
    return [total(name).alias(name) for name in names]


def records_per_second(record_count: Column, seconds: Column) -> Column:
    """Compute throughput in records per second; null unless both inputs are positive."""
    return F.when(
        (record_count > 0) & (seconds > 0), record_count / seconds.cast("double")
    )
