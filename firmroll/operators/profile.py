"""Column profiling for any table. Each profile scans its table once, regardless of column count."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from firmroll.functions.dates import month_start
from firmroll.functions.evaluation import array_literal
from firmroll.functions.measures import count_rows, total
from firmroll.functions.text import quoted
from firmroll.schema import BYTES_PER_MIB, COLUMNS, DEFAULTS

# Maps a column name to its SQL aggregate expressions, keyed by output alias.
MetricsBuilder = Callable[[str], dict[str, str]]

# SQL functions for numeric summary statistics; stddev is the sample standard deviation.
_STATISTICS = ("count", "mean", "stddev", "min", "max")


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def aggregate_per_column(
    rows: DataFrame,
    build_metrics: MetricsBuilder,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``build_metrics(name)`` for all ``columns`` in one pass, with one row per column.

    The result contains ``by``, ``row_count``, ``column_name``, its 1-based ``position`` and the
    metrics. Only each group's single aggregated row is unpivoted, never the input table.
    """

    def build_struct_sql(name: str) -> str:
        return (
            "struct("
            + ", ".join(
                f"{sql} AS {alias}" for alias, sql in build_metrics(name).items()
            )
            + ")"
        )

    metric_structs = F.expr("array(" + ", ".join(map(build_struct_sql, columns)) + ")")
    wide = rows.groupBy(*by).agg(
        count_rows().alias("row_count"), metric_structs.alias("entries")
    )
    return wide.select(
        *by, "row_count", F.posexplode("entries").alias("index", "entry")
    ).select(
        *by,
        "row_count",
        array_literal(list(columns), "array<string>")[F.col("index")].alias(
            "column_name"
        ),
        (F.col("index") + 1).alias("position"),
        "entry.*",
    )


def table_profile(rows: DataFrame) -> DataFrame:
    """Profile each column's type, null count, UTF-8 text size and, if numeric, basic statistics."""
    numeric_names = numeric_columns(rows)

    def build_metrics(name: str) -> dict[str, str]:
        return {
            "non_null": f"count({quoted(name)})",
            "size_bytes": f"coalesce(sum(octet_length(string({quoted(name)}))), 0)",
            **(
                _statistic_expressions(name)
                if name in numeric_names
                else dict.fromkeys(_STATISTICS, "NULL")
            ),
        }

    type_names = array_literal(
        [type_name for _, type_name in rows.dtypes], "array<string>"
    )
    total_bytes = F.sum("size_bytes").over(Window.partitionBy("row_count"))
    return aggregate_per_column(rows, build_metrics, rows.columns).select(
        "column_name",
        "position",
        F.element_at(type_names, F.col("position")).alias("type_name"),
        (F.col("row_count") - F.col("non_null")).alias("null_count"),
        "size_bytes",
        F.col("row_count").alias("total_rows"),
        F.lit(len(rows.columns)).alias("total_columns"),
        (total_bytes / BYTES_PER_MIB).alias("dataset_mib"),
        F.col("count").cast("bigint").alias("value_count"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.col("min").cast("double").alias("min_value"),
        F.col("max").cast("double").alias("max_value"),
    )


def compute_numeric_statistics(rows: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min and max for each numeric column, in long format."""
    columns = numeric_columns(rows)
    if not columns:
        raise ValueError("The table has no numeric column.")
    stats = aggregate_per_column(rows, _statistic_expressions, columns)
    return stats.unpivot("column_name", list(_STATISTICS), "statistic", "stat_value")


def profile_partitions(rows: DataFrame) -> DataFrame:
    """Summarize the table's row count, column count and partition skew in a single row."""
    partition_sizes = (
        rows.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
    )
    return partition_sizes.agg(
        total("count").alias("row_count"),
        F.lit(len(rows.columns)).alias("num_cols"),
        count_rows().cast("int").alias("num_partitions"),
        F.coalesce(F.min("count"), F.lit(0)).alias("min_rows"),
        F.coalesce(F.max("count"), F.lit(0)).alias("max_rows"),
    )


def compute_control_totals(rows: DataFrame) -> DataFrame:
    """Count rows, columns, null cells and companies in a single row for load reconciliation."""
    nulls_per_row = F.expr(
        " + ".join(f"int({quoted(name)} IS NULL)" for name in rows.columns)
    )
    return rows.agg(
        count_rows().alias("row_count"),
        F.lit(len(rows.columns)).alias("column_count"),
        total(nulls_per_row).alias("null_cells"),
        F.count_distinct("cnpj_basico").alias("companies"),
    )


def completeness_by_state(rows: DataFrame) -> DataFrame:
    """Compute null, blank and default-filled counts and completeness per state and raw column."""

    def build_metrics(name: str) -> dict[str, str]:
        return {
            "non_null": f"count({name})",
            "blank_count": f"count_if(ltrim({name}) = '')",
        }

    null_count = F.col("row_count") - F.col("non_null")
    return aggregate_per_column(rows, build_metrics, COLUMNS, by=["uf"]).select(
        "uf",
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        "blank_count",
        F.when(F.col("column_name").isin(*DEFAULTS), null_count)
        .otherwise(0)
        .alias("filled_count"),
        ((F.col("non_null") - F.col("blank_count")) / F.col("row_count")).alias(
            "present_share"
        ),
    )


def get_top_values(rows: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent non-null values and the exact distinct count per string column.

    Each task keeps only its local top values per column before the ranking shuffle, so a column
    with billions of distinct values is never shuffled into a single task.
    """
    unpivoted = rows.select(
        F.posexplode(F.array(*rows.columns)).alias("column", "top_value")
    )
    non_null_values = unpivoted.filter(F.col("top_value").isNotNull())
    counts = non_null_values.groupBy("column", "top_value").agg(
        count_rows().alias("row_count")
    )
    # Reference row_count to prevent column pruning, so both branches reuse the same shuffle.
    distinct_count = F.count_if(F.col("row_count") > 0).alias("distinct_values")
    rank_window = Window.partitionBy("column").orderBy(F.desc("row_count"), "top_value")
    ranked = counts.withColumn("position", F.row_number().over(rank_window))
    top_values = ranked.filter(F.col("position") <= limit)
    return top_values.join(
        counts.groupBy("column").agg(distinct_count), "column"
    ).select(
        F.lit(rows.columns)[F.col("column")].alias("column_name"),
        "position",
        "top_value",
        "row_count",
        (F.col("row_count") / rows.agg(count_rows()).scalar()).alias("share"),
        "distinct_values",
    )


def detect_null_rate_drift(
    base: DataFrame, updates: DataFrame, tolerance_percent: int = 10
) -> DataFrame:
    """Compare each column's monthly null rate in the updates with its rate in the base extract.

    A column is flagged as ``drifted`` if the rates differ by more than the tolerance, in percentage
    points. Updates delivered more than once are deduplicated.
    """
    # Pack each update's null flags into one bitmask to keep the deduplication shuffle small.
    null_bits = (
        f"shiftleft(bigint({name} IS NULL), {bit})" for bit, name in enumerate(COLUMNS)
    )
    deduplicated = updates.select(
        "update_id",
        month_start("extracted_at").alias("month_start"),
        F.expr(" | ".join(null_bits)).alias("mask"),
    ).distinct()
    monthly = aggregate_per_column(
        deduplicated,
        lambda name: {"null_count": f"sum(getbit(mask, {COLUMNS.index(name)}))"},
        COLUMNS,
        by=["month_start"],
    )
    baseline = aggregate_per_column(
        base, lambda name: {"non_null": f"count({name})"}, COLUMNS
    ).select(
        "column_name",
        F.nullif("row_count", F.lit(0)).alias("base_rows"),
        (F.col("row_count") - F.col("non_null")).alias("base_nulls"),
    )
    null_count, row_count, base_null_count, base_row_count = (
        F.col(name).cast("decimal(16,0)")
        for name in ("null_count", "row_count", "base_nulls", "base_rows")
    )
    scaled_diff = F.abs(null_count * base_row_count - base_null_count * row_count)
    return monthly.join(baseline, "column_name").select(
        "month_start",
        "column_name",
        F.col("row_count").alias("updates"),
        "null_count",
        (F.col("null_count") / F.col("row_count")).alias("null_share"),
        (F.col("base_nulls") / F.col("base_rows")).alias("base_share"),
        (scaled_diff * 100 > row_count * base_row_count * tolerance_percent).alias(
            "drifted"
        ),
    )


def _statistic_expressions(name: str) -> dict[str, str]:
    # Cast to double to avoid overflow when summing large integers or decimals.
    return {
        statistic: f"{statistic}(double({quoted(name)}))" for statistic in _STATISTICS
    }
