"""Establishment lifecycle metrics: openings, closures and cohort survival."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.dates import compact_date, month_start
from firmroll.functions.evaluation import evaluate_columns_once
from firmroll.functions.measures import count_rows
from firmroll.schema import CLOSED, DAYS_PER_YEAR, STATUS

HORIZON_YEARS = (1, 2, 5, 10)


def get_lifespans(gold: DataFrame) -> DataFrame:
    """Return ``uf``, ``opened``, ``is_closed`` and ``closed`` for each row with an opening date.

    ``closed`` is null unless the status is closed and its date is valid and not before ``opened``.
    """
    is_closed = F.col(STATUS).eqNullSafe(CLOSED)
    closing_date = F.when(is_closed, compact_date("data_situacao_cadastral"))
    lifespans = gold.select(
        "uf",
        evaluate_columns_once(
            opened=F.col("data_abertura"), is_closed=is_closed, closed=closing_date
        ),
    )
    valid_closing_date = F.when(F.col("closed") >= F.col("opened"), F.col("closed"))
    return lifespans.filter(F.col("opened").isNotNull()).withColumn(
        "closed", valid_closing_date
    )


def compute_monthly_flows(gold: DataFrame) -> DataFrame:
    """Compute openings, closures and their running net total (``stock``) per state and month."""
    event_months = F.array(month_start("opened"), month_start("closed"))
    events = get_lifespans(gold).select(
        "uf", F.posexplode(event_months).alias("event", "month_start")
    )
    is_opening = F.col("event") == 0
    flows = (
        events.filter(F.col("month_start").isNotNull())
        .groupBy("uf", "month_start")
        .agg(
            F.count_if(is_opening).alias("openings"),
            F.count_if(~is_opening).alias("closures"),
        )
    )
    running_window = Window.partitionBy("uf").orderBy("month_start")
    return flows.withColumn(
        "stock", F.sum(F.col("openings") - F.col("closures")).over(running_window)
    )


def cohort_survival(
    gold: DataFrame, observed_until: date, horizons: Sequence[int] = HORIZON_YEARS
) -> DataFrame:
    """Compute survival rates by opening year and horizon, among rows observed for the full horizon.

    Closed rows without a valid closing date are excluded because their survival time is unknown.
    """
    valid_lifespans = get_lifespans(gold).filter(
        ~F.col("is_closed") | F.col("closed").isNotNull()
    )
    durations = valid_lifespans.select(
        F.year("opened").alias("opening_year"),
        F.datediff(F.lit(observed_until), "opened").alias("days_observed"),
        F.datediff("closed", "opened").alias("days_open"),
    )
    horizon_days = F.col("horizon_years") * DAYS_PER_YEAR
    survived = F.col("days_open").isNull() | (F.col("days_open") > horizon_days)
    return (
        durations.withColumn("horizon_years", F.explode(F.lit(list(horizons))))
        .filter(F.col("days_observed") >= horizon_days)
        .groupBy("opening_year", "horizon_years")
        .agg(count_rows().alias("observed"), F.count_if(survived).alias("survived"))
        .withColumn("survival_rate", F.col("survived") / F.col("observed"))
    )
