"""Recompute stored ages as of a new date when no new data has arrived."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.measures import count_rows
from firmroll.operators import layers
from firmroll.operators.kpis import MEAN_AGE_ROW, TOTAL_ROW
from firmroll.plans import stages
from firmroll.plans.daily import DailyJob
from firmroll.plans.inputs import layer_path
from firmroll.session import run_concurrently
from firmroll.sources import storage
from firmroll.sources.csv_files import read_csv
from firmroll.sources.databases import Target
from firmroll.sources.parquet import write_layer


def refresh_ages(
    spark: SparkSession,
    output_dir: str,
    day: date | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Recompute gold ages as of ``day`` (default: today) and rebuild the profile and summary.

    Uses only the data already stored in ``output_dir``. For a daily job's output, this starts a new
    run that publishes as usual, so readers are not disrupted. Returns the row count and mean age
    reported by each of the three refreshed outputs.
    """
    day, resolve_path = day or date.today(), partial(storage.join, output_dir)
    if storage.exists(spark, resolve_path(stages.JOURNAL)):
        DailyJob(spark, output_dir, target).refresh(day)
    else:
        # Materialize the new layer before overwriting the one it is derived from.
        refreshed_df = storage.materialize(
            layers.with_age(spark.read.parquet(resolve_path(stages.GOLD)), day), "gold"
        )
        writes = [
            partial(write_layer, refreshed_df, resolve_path(stages.GOLD)),
            partial(stages.write_profile, refreshed_df, resolve_path(stages.PROFILE)),
            partial(stages.write_summary, refreshed_df, resolve_path(stages.SUMMARY)),
        ]
        run_concurrently(spark, writes)

    def compute_metrics(
        name: str, df: DataFrame, row_count: Column, mean_age: Column
    ) -> DataFrame:
        return df.agg(
            F.lit(name).alias("output_name"),
            F.lit(day).alias("as_of"),
            row_count.cast("bigint").alias("row_count"),
            mean_age.cast("double").alias("mean_age"),
        )

    gold_df = spark.read.parquet(layer_path(spark, output_dir, stages.GOLD))
    age_profile_df = spark.read.parquet(resolve_path(stages.PROFILE)).filter(
        "column_name = 'idade_em_anos'"
    )
    summary_df = read_csv(
        spark, resolve_path(stages.SUMMARY), "estatistica string, valor string"
    )
    summary_metrics = (
        F.max(F.when(F.col("estatistica") == statistic, F.col("valor")))
        for statistic in (TOTAL_ROW, MEAN_AGE_ROW)
    )
    return (
        compute_metrics("gold", gold_df, count_rows(), F.avg("idade_em_anos"))
        .union(
            compute_metrics(
                "profile", age_profile_df, F.max("total_rows"), F.max("mean")
            )
        )
        .union(compute_metrics("summary", summary_df, *summary_metrics))
    )
