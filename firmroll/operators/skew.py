"""Skew-aware joins and windows for tables with hot keys.

Regular aggregations need no skew handling, because Spark partially aggregates before the shuffle.
Joins and windows send all rows of a key to one task. This module samples the data to detect keys
too large for that, and routes only their rows through a more expensive plan. The sample affects
the plan, never the result, and without hot keys the plan is a regular join or window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.functions.evaluation import array_literal
from firmroll.functions.measures import count_rows
from firmroll.operators.windows import Order, WindowColumns, Windows
from firmroll.session import get_shuffle_partitions
from firmroll.sources.parquet import write_scratch
from firmroll.sources.storage import materialize, size_in_bytes

# Session config: a key with fewer rows than this is never worth splitting.
HOT_KEY_ROWS_CONF = "spark.firmroll.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# A key with more rows than this is split even if it is smaller than an average partition.
_ALWAYS_HOT_ROWS = 2_000_000

# Only this many of the largest keys are split, which bounds the data collected and broadcast.
_MAX_HOT_KEYS = 20_000

# Expected number of sampled rows for the smallest hot key.
_SAMPLE_HITS = 40

# Salts and chunks are assigned to tasks at random, so balancing the load takes several per task.
_SALTS_PER_TASK = 128
_MAX_SALTS = 500_000
_CHUNKS_PER_TASK = 4

# Broadcast thresholds for ``lookup_join``: row count (session config) and size on disk.
BROADCAST_ROWS_CONF = "spark.firmroll.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000
_MAX_BROADCAST_BYTES = 8 * 1024**2

PerKeyTransform = Callable[[DataFrame, Windows], DataFrame]


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run a one-off ``HotKeys.join``."""
    return HotKeys(rows, keys).join(rows, lookup_df, how)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize a typically small ``lookup_df`` and broadcast join it if it is small enough.

    Larger lookup tables fall back to a salted shuffle join with the same result.
    """
    spark = rows.sparkSession
    materialized = write_scratch(lookup_df, "lookup")
    max_rows = int(spark.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS)))
    if (
        materialized.row_count <= max_rows
        and size_in_bytes(spark, materialized.path) <= _MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(materialized.rows), list(keys), how)
    return salted_join(rows, materialized.rows, keys, how)


def per_key(
    rows: DataFrame, keys: Sequence[str], transform: PerKeyTransform
) -> DataFrame:
    """Detect hot keys and run a one-off ``HotKeys.per_key``."""
    return HotKeys(rows, keys).per_key(rows, transform)


class HotKeys:
    """Detects and handles values of ``keys`` with more ``rows`` than an average shuffle partition.

    Detection scans the key columns once; the instance can then be reused for any number of joins
    and windows over those rows or subsets of them. The scan is skipped if ``row_count`` is known
    and too small for any key to be hot.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ):
        self.keys = list(keys)
        min_rows = int(
            rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
        )
        below_threshold = row_count is not None and row_count < min_rows
        self.loads = {} if below_threshold else self._measure(rows, min_rows)

    def _measure(self, rows: DataFrame, min_rows: int) -> dict[int, float]:
        """Map each hot key's hash to its estimated size as a multiple of the rows per task."""
        spark = rows.sparkSession
        fraction = min(1.0, _SAMPLE_HITS / min_rows)
        sample_df = (
            rows.select(*self.keys)
            .sample(fraction, seed=0)
            .select(self._hash().alias("key"))
        )
        sizes_df = sample_df.rollup("key").agg((count_rows() / fraction).alias("size"))
        candidates_df = sizes_df.filter(F.col("size") >= min_rows).orderBy(
            F.desc("size")
        )
        key_sizes = dict(candidates_df.take(_MAX_HOT_KEYS + 1))
        rows_per_task = min(
            key_sizes.pop(None, 0) / get_shuffle_partitions(spark), _ALWAYS_HOT_ROWS
        )
        return {
            key: size / rows_per_task
            for key, size in key_sizes.items()
            if size >= rows_per_task
        }

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a ``lookup_df`` with few rows per key, using an inner or any left join.

        Hot-key rows are salted using their values and input partition ID, both of which are
        deterministic across task retries. The key's lookup rows are replicated for each salt.
        """
        if not self.loads:
            return rows.join(lookup_df, self.keys, how)
        salt_counts = [
            min(int(load * _SALTS_PER_TASK), _MAX_SALTS) for load in self.loads.values()
        ]
        key_hashes = array_literal(list(self.loads), "array<bigint>")
        salt_count_by_hash = F.map_from_arrays(
            key_hashes, array_literal(salt_counts, "array<int>")
        )
        num_salts = F.when(self._is_hot(), salt_count_by_hash[self._hash()])
        hashable_cols = [
            name for name, type_name in rows.dtypes if "map<" not in type_name
        ]
        salt = F.coalesce(
            F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts), F.lit(0)
        )
        all_salts = F.sequence(F.lit(0), num_salts.otherwise(1) - 1)
        replicated_df = lookup_df.withColumn("_salt", F.explode(all_salts))
        return (
            rows.withColumn("_salt", salt)
            .join(replicated_df, [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def per_key(self, rows: DataFrame, transform: PerKeyTransform) -> DataFrame:
        """Apply a ``transform`` that treats keys independently, with chunked windows for hot keys.

        Regular keys are shuffled once, and every grouping and window in ``transform`` reuses that
        partitioning.
        """
        if not self.loads:
            return transform(rows.repartition(*self.keys), Windows(self.keys))
        regular_df = transform(
            rows.filter(~self._is_hot()).repartition(*self.keys), Windows(self.keys)
        )
        return regular_df.unionByName(
            transform(rows.filter(self._is_hot()), ChunkedWindows(self.keys))
        )

    def _hash(self) -> Column:
        return F.xxhash64(*self.keys)

    def _is_hot(self) -> Column:
        return self._hash().isin(*self.loads)


class ChunkedWindows(Windows):
    """``Windows`` implementation for the few keys that are too large for one task.

    Range partitioning splits each key into consecutive chunks. Windows run within each chunk, and
    only the boundary rows are sent to a single task to propagate results between chunks.
    """

    def count_distinct(self, value: Column | str) -> Column:
        return F.count_distinct(value)

    def in_groups(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        having: Column,
        **aggregates: Column,
    ) -> DataFrame:
        if group_cols:
            # Most subgroups of a hot key are small enough for regular windows.
            return per_key(
                materialize(rows, "groups"),
                [*self.keys, *group_cols],
                lambda df, windows: windows.in_groups(df, [], having, **aggregates),
            )
        agg_df = rows.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        # Safe to broadcast: one row per hot key, so at most _MAX_HOT_KEYS rows.
        return rows.join(F.broadcast(agg_df.filter(having)), self.keys)

    def look_back(
        self,
        rows: DataFrame,
        order_by: Order,
        max_lag: int,
        build_columns: WindowColumns,
    ) -> DataFrame:
        chunk_window = self._window(order_by, "_chunk")
        chunked_df = self._chunks(rows, order_by).withColumns(
            {
                **build_columns(chunk_window),
                "_head": F.row_number().over(chunk_window) <= max_lag,
                "_tail": F.lead("_chunk", max_lag).over(chunk_window).isNull(),
            }
        )
        # The frames of a chunk's first rows contain only boundary rows (chunk heads and tails).
        boundary_window = self._window(
            order_by, F.when(~F.col("_head") & ~F.col("_tail"), F.col("_chunk"))
        )
        corrected_cols = {
            name: F.when(F.col("_head"), cross_chunk_value).otherwise(F.col(name))
            for name, cross_chunk_value in build_columns(boundary_window).items()
        }
        return chunked_df.withColumns(corrected_cols).drop("_chunk", "_head", "_tail")

    def running_sum(self, rows: DataFrame, order_by: Order, value: Column) -> DataFrame:
        chunk_window = self._window(order_by, "_chunk")
        is_head = F.row_number().over(chunk_window) == 1
        chunked_df = self._chunks(rows, order_by).withColumns(
            {**self._sums(value, chunk_window), "_head": is_head}
        )
        # Compute the offset and key total on each chunk's first row, then propagate to the rest.
        heads_window = self._window(order_by, F.when(~F.col("_head"), F.col("_chunk")))
        cross_chunk_sums = self._sums(F.col("overall"), heads_window)
        offsets_df = chunked_df.withColumns(
            {
                "_before": cross_chunk_sums["running"] - F.col("overall"),
                "_overall": cross_chunk_sums["overall"],
            }
        )
        corrected_cols = {
            "running": F.col("running") + F.first("_before").over(chunk_window),
            "overall": F.first("_overall").over(chunk_window),
        }
        return offsets_df.withColumns(corrected_cols).drop(
            "_chunk", "_head", "_before", "_overall"
        )

    def _chunks(self, rows: DataFrame, order_by: Order) -> DataFrame:
        num_chunks = _CHUNKS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        partitioned_df = rows.repartitionByRange(num_chunks, *self.keys, *order_by)
        return partitioned_df.withColumn("_chunk", F.spark_partition_id())
