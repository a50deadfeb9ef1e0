"""Helpers for inspecting file layout and repartitioning data for efficient reads and writes."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from firmroll.sources import storage

# Minimum number of rows that justifies the overhead of a separate task.
_MIN_TASK_ROWS = 5_000


def file_count(df: DataFrame) -> int:
    """Return the number of input files without fetching all their names as ``inputFiles`` does."""
    return len(df._jdf.inputFiles())


def repartition_for_parallelism(
    df: DataFrame,
    reference_df: DataFrame | None = None,
    task_rows: int = _MIN_TASK_ROWS,
) -> DataFrame:
    """Repartition a scan before parsing or writing if its file layout would leave cores idle.

    A Parquet row group is read by a single task regardless of its size. A table with at least half
    as many row groups as cores, which includes any large table, is returned unchanged. For a
    stream, the layout is taken from the batch DataFrame ``reference_df``. ``task_rows`` is the
    approximate minimum number of rows per task.
    """
    spark = df.sparkSession
    source_df = df if reference_df is None else reference_df
    num_cores = spark.sparkContext.defaultParallelism
    if file_count(source_df) * 2 >= num_cores:
        return df
    files = (unquote(uri) for uri in source_df.inputFiles() if uri.endswith(".parquet"))
    group_sizes = [
        size for file in files for size in storage.row_group_sizes(spark, file)
    ]
    num_tasks = min(num_cores, sum(group_sizes) // task_rows)
    return (
        df.repartition(num_tasks, "_metadata.row_index")
        if len(group_sizes) * 2 < num_tasks
        else df
    )


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large table to avoid writing many small files."""
    return df.hint("rebalance")
