"""Jobs that train classification, clustering and forecasting models on the extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmroll.models import division, forecast, inactivity, segments
from firmroll.operators import layers
from firmroll.plans.inputs import compute_gold_rows, read_valid_rows
from firmroll.schema import EXTRACT_DAY


def inactivity_risk_model(
    spark: SparkSession, tables_dir: str, observed_until: date = EXTRACT_DAY
) -> DataFrame:
    """Score each establishment's inactivity risk from its age, activity, location and contacts."""
    return inactivity.score(
        layers.enrich(read_valid_rows(spark, tables_dir), observed_until)
    )


def infer_activity_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each row's division from name and secondary activities, to impute missing codes."""
    return division.predict(read_valid_rows(spark, tables_dir))


def municipality_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster municipalities into six segments by activity mix."""
    return segments.segment(read_valid_rows(spark, tables_dir))


def forecast_openings(
    spark: SparkSession, tables_dir: str, observed_until: date = EXTRACT_DAY
) -> DataFrame:
    """Forecast each state's monthly openings a year ahead, with a backtest on the last year."""
    return forecast.openings(compute_gold_rows(spark, tables_dir), observed_until)
