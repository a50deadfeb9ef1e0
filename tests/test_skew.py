"""Tests that a hot key (a third of all rows) is spread across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from firmroll.operators.skew import ChunkedWindows, HotKeys
from firmroll.operators.windows import Windows
from tests.compare import assert_same_rows, collect_sorted_values

ROWS = 240_000


@pytest.fixture
def skewed(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(ROWS, numPartitions=8).withColumn("key", key)


def max_partition_fraction(df):
    partition_sizes = collect_sorted_values(
        df.groupBy(F.spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / ROWS


def compute_fingerprint(df):
    return df.agg(F.count("id"), F.bit_xor(F.xxhash64(*sorted(df.columns)))).first()


def test_detects_only_high_frequency_keys_as_hot(skewed):
    assert len(HotKeys(skewed, ["key"]).loads) == 1
    assert HotKeys(skewed, ["id"]).loads == {}
    assert HotKeys(skewed.limit(0), ["key"]).loads == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(0, ROWS, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("label")
    )
    salted_df = HotKeys(skewed, ["key"]).join(skewed, lookup_df, how)
    assert compute_fingerprint(salted_df) == compute_fingerprint(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(salted_df) < 0.15


def test_window_over_hot_key_balances_partitions(skewed):
    def add_running_count(df, windows):
        return windows.running_sum(df, ["id"], F.lit(1))

    numbered_df = HotKeys(skewed, ["key"]).per_key(skewed, add_running_count)
    assert compute_fingerprint(numbered_df) == compute_fingerprint(
        add_running_count(skewed, Windows(["key"]))
    )
    assert max_partition_fraction(numbered_df.filter("running > 0")) < 0.25


@pytest.mark.parametrize("tasks", [1, 4, 50])
def test_chunked_windows_match_standard_windows_with_small_chunks(
    spark, setting, tasks
):
    setting("spark.sql.shuffle.partitions", tasks)
    df = spark.range(120).selectExpr(
        "id", "int(log2(id + 1)) AS key", "id * 37 % 11 AS value"
    )

    def build_lookback_columns(window):
        preceding_window = window.rowsBetween(-5, -1)
        return {
            "before": F.lag("value").over(window),
            "recent": F.sum("value").over(preceding_window),
        }

    def apply_window_operations(windows):
        return [
            windows.look_back(df, [F.desc("id")], 5, build_lookback_columns),
            windows.running_sum(df, ["id"], F.col("value")),
            windows.in_groups(df, ["value"], F.col("least") % 4 > 0, least=F.min("id")),
            df.groupBy("key").agg(windows.count_distinct("value").alias("values")),
        ]

    for chunked_df, expected_df in zip(
        apply_window_operations(ChunkedWindows(["key"])),
        apply_window_operations(Windows(["key"])),
    ):
        assert_same_rows(chunked_df, expected_df)
