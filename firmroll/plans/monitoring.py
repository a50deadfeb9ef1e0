"""Jobs that monitor the daily job's runs."""

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import monitoring
from firmroll.plans import stages
from firmroll.plans.inputs import attempt_rows
from firmroll.sources.csv_files import write_csv
from firmroll.sources.storage import output_path


def run_log_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the run log as CSV: duration, CPU, memory, records and throughput per run and stage."""
    run_log_df = monitoring.build_run_log(attempt_rows(spark, tables_dir))
    return write_csv(run_log_df, output_path(spark, output_dir, stages.RUN_LOG))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each run: elapsed and execution time, retries, slowest stage and restart point."""
    return monitoring.summarize_runs(attempt_rows(spark, tables_dir))


def stage_resource_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly trends in each stage's duration, CPU, memory and throughput."""
    return monitoring.compute_resource_trends(attempt_rows(spark, tables_dir))


def run_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag attempts that were unusually slow, loaded too few records or downloaded nothing."""
    return monitoring.detect_anomalies(attempt_rows(spark, tables_dir))


def missed_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find date ranges with no completed load, during which a feed's tables were stale."""
    return monitoring.find_missed_loads(attempt_rows(spark, tables_dir))
