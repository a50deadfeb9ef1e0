"""Approximate profiles that scan the table once and shuffle only fixed-size sketches."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.contacts import normalize_email
from firmroll.functions.dates import age_in_days
from firmroll.functions.measures import total
from firmroll.functions.text import quoted
from firmroll.operators.profile import aggregate_per_column

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error of about 0.1%.
_KLL_SIZE = 4000

# Each task builds a sketch. These are first merged into this many buckets, because merging the
# sketches of a million tasks would overload a single task.
_MERGE_BUCKETS = 256


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    columns = df.columns
    # Hash the values first, because the sketch would skip empty strings.
    hash_exprs = (
        f"nvl2({name}, xxhash64({name}), NULL) AS {name}"
        for name in map(quoted, columns)
    )

    def build_agg_exprs(name: str) -> dict[str, str]:
        hash_col = quoted(name)
        return {
            "non_null": f"count({hash_col})",
            "sketch": f"hll_sketch_agg({hash_col}, {_HLL_BITS})",
        }

    buckets_df = aggregate_per_column(
        _with_merge_bucket(df.selectExpr(*hash_exprs)),
        build_agg_exprs,
        columns,
        by=["_lane"],
    )
    # Add an empty bucket so that every column is reported even if the table has no rows.
    column_names_df = _single_row_df(df).select(
        F.explode(F.lit(columns)).alias("column_name")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        buckets_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("non_null").alias("non_null"),
            F.least(estimate, total("non_null")).alias("distinct_estimate"),
        )
    )


def estimate_age_quantiles(gold_df: DataFrame, as_of: date) -> DataFrame:
    """Estimate the ``PERCENTILES`` of age in days per state, each within 0.1% of its true rank."""
    age = age_in_days("data_abertura", as_of)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    ages_df = _with_merge_bucket(gold_df.select("uf", age.alias("age")))
    buckets_df = ages_df.groupBy("uf", "_lane").agg(
        F.count("age").alias("row_count"),
        F.kll_sketch_agg_bigint("age", _KLL_SIZE).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    states_df = (
        buckets_df.filter("row_count > 0")
        .groupBy("uf")
        .agg(
            total("row_count").alias("row_count"),
            F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(probabilities)).alias(
                "ages"
            ),
        )
    )
    quantiles_df = states_df.select(
        "uf", "row_count", F.posexplode("ages").alias("index", "age_days")
    )
    percentile = F.lit(list(PERCENTILES))[F.col("index")]
    return quantiles_df.select("uf", percentile.alias("pct"), "row_count", "age_days")


def find_frequent_emails(df: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find emails that occur in at least ``1 / inverse_support`` of the rows that have an email.

    A Misra-Gries sketch overcounts by less than a fifth of that threshold and never undercounts,
    so no address above the threshold is missed and none far below it is reported.
    """
    # The sketch's error is at most 3.5 times the row count divided by the number of tracked items.
    max_items_tracked = F.lit(math.ceil(3.5 * 5 * inverse_support))
    emails_df = df.select(normalize_email("correio_eletronico").alias("email")).dropna()
    # Spark cannot merge an empty set of sketches, so always add one row with a null email.
    emails_df = _with_merge_bucket(
        emails_df.union(_single_row_df(df).select(F.lit(None)))
    )
    buckets_df = emails_df.groupBy("_lane").agg(
        F.count("email").alias("total"),
        F.call_function(
            "approx_top_k_accumulate", F.col("email"), max_items_tracked
        ).alias("sketch"),
    )
    merged_df = buckets_df.agg(
        total("total").alias("total"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    items_df = merged_df.select(F.inline(top_k), "total").dropna()
    frequent_df = items_df.filter(F.col("count") * inverse_support >= F.col("total"))
    return frequent_df.select(
        F.col("item").alias("email"), F.col("count").alias("estimate"), "total"
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS)


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1)
