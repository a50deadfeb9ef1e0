"""Forecast monthly openings per state one year ahead.

Monthly counts per state are too sparse to estimate trend or seasonality. Both are therefore
estimated nationally, and the result is allocated by each state's share:

    forecast = last year's openings x yearly growth x the month's share x the state's share
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.dates import month_start
from firmroll.functions.measures import sum_columns, total
from firmroll.sources.storage import materialize

HORIZON_MONTHS = 12

# Exponential decay: the weight of each year of history relative to the following year.
_DECAY = 0.8

# Weighted opening count at which the estimated growth rate is shrunk by about half.
_SPARSE_HISTORY_THRESHOLD = 30


def openings(gold: DataFrame, observed_until: date) -> DataFrame:
    """Forecast openings per state for the 12 months up to ``observed_until`` and the 12 after.

    The first 12 months are a backtest: they are forecast from earlier data only and include
    the ``actual`` openings.
    """
    forecast_start = F.add_months(month_start(F.lit(observed_until)), 1)
    origins = F.array(F.add_months(forecast_start, -HORIZON_MONTHS), forecast_start)
    history = _build_monthly_history(gold, origins)

    offset, count = F.col("offset"), F.col("count")
    actuals = F.array(
        *(total(F.when(offset == step, count)) for step in range(HORIZON_MONTHS))
    )
    state_months = (
        history.groupBy("origin", "uf")
        .agg(total("weight").alias("weight"), actuals.alias("actuals"))
        .select(
            "origin", "uf", "weight", F.posexplode("actuals").alias("ahead", "actual")
        )
    )
    return state_months.join(
        _forecast_national_openings(history), ["origin", "ahead"], "left"
    ).select(
        "uf",
        F.add_months("origin", "ahead").alias("month_start"),
        F.when(F.col("origin") < forecast_start, F.col("actual")).alias("actual"),
        F.coalesce(F.col("weight") * F.col("per_weight"), F.lit(0.0)).alias("forecast"),
    )


def _build_monthly_history(gold: DataFrame, origins: Column) -> DataFrame:
    """Return the ``count`` of openings per state and month for each forecast ``origin``.

    ``offset`` is the number of months since the origin. ``weight`` is null from the origin on.
    """
    counts = gold.groupBy("uf", month_start("data_abertura").alias("month")).count()
    offset = F.col("offset")
    years_back = F.floor((-offset - 1) / HORIZON_MONTHS)
    return (
        materialize(counts, "openings")
        .withColumn("origin", F.explode(origins))
        .withColumn("offset", F.months_between("month", "origin").cast("int"))
        .withColumn(
            "weight", F.when(offset < 0, F.col("count") * F.pow(_DECAY, years_back))
        )
    )


def _forecast_national_openings(history: DataFrame) -> DataFrame:
    """Forecast openings per unit of state weight (``per_weight``) by origin and month ``ahead``."""
    offset = F.col("offset")
    monthly_totals = (
        history.filter(offset < 0)
        .groupBy("origin", F.pmod(offset, HORIZON_MONTHS).alias("ahead"))
        .agg(
            *sum_columns("weight"),
            total(F.when(offset >= -HORIZON_MONTHS, F.col("count"))).alias("last_year")
        )
    )
    origin_window = Window.partitionBy("origin")
    total_weight = F.sum("weight").over(origin_window)
    last_year = F.sum("last_year").over(origin_window)
    # Year-over-year growth: the weighted history relative to the same history lagged one year.
    growth = _smoothed_ratio(total_weight * _DECAY, total_weight - last_year)
    expected = last_year * growth * F.try_divide("weight", total_weight)
    return monthly_totals.select(
        "origin", "ahead", F.try_divide(expected, total_weight).alias("per_weight")
    )


def _smoothed_ratio(current: Column, previous: Column) -> Column:
    """Return ``current / previous``, shrunk towards 1 for a small baseline or a large change."""
    delta = current - previous
    return 1 + delta * previous / (
        previous**2 + delta**2 + _SPARSE_HISTORY_THRESHOLD**2
    )
