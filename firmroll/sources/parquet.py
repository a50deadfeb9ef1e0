"""Read and write Parquet layers, overwriting them in full or one state partition at a time."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.measures import count_rows
from firmroll.functions.text import is_full_match
from firmroll.sources import storage

log = logging.getLogger(__name__)

_STATE_PARTITION_COLUMN = "state"

# Well-formed state codes are used as partition values, and malformed ones are hex-encoded. Other
# values come from shifted fields and have unbounded cardinality, so they share one partition.
_STATE_CODE_PATTERN = "[A-Z]{2}"
_MALFORMED_STATE_PATTERN = "[A-Za-z ]{0,3}"
_FALLBACK_PARTITION = "other"


@dataclass(frozen=True)
class Written:
    """A DataFrame over the written files and the metrics collected during the write."""

    path: str
    rows: DataFrame
    row_count: int
    partitions: int
    counts: dict[str, int]


def write_layer(
    rows: DataFrame, path: str, omit: tuple[str, ...] = (), **counts: Column
) -> Written:
    """Overwrite the Parquet layer at ``path``.

    The row count and the aggregates in ``counts`` are observed during the write to avoid a second
    scan. Columns in ``omit`` are available to those aggregates but are not written.
    """
    observation = Observation()
    metric_exprs = {
        "rows": count_rows(),
        "last_partition": F.max(F.spark_partition_id()),
        **counts,
    }
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    output_df = observed_df.drop(*omit)
    output_df.write.mode("overwrite").parquet(path)

    metrics = dict(observation.get)
    last_partition = metrics.pop("last_partition")
    log.info("Wrote %s: %s", path, metrics)
    return Written(
        path=path,
        rows=rows.sparkSession.read.schema(output_df.schema).parquet(path),
        row_count=metrics.pop("rows"),
        partitions=0 if last_partition is None else last_partition + 1,
        counts=metrics,
    )


def write_scratch(rows: DataFrame, purpose: str, **counts: Column) -> Written:
    """Write an intermediate result like ``storage.materialize``, also collecting write metrics."""
    return write_layer(rows, storage.scratch_path(rows.sparkSession, purpose), **counts)


def write_by_state(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the layer at ``path``, partitioned by state (``uf``), and read it back.

    ``uf`` is also stored in the files because directory names cannot distinguish an empty string
    from null, or 'SP' from 'sp' on case-insensitive file systems. Rebalancing writes a single file
    for a small state and splits a large one across as many tasks as needed.
    """
    uf = F.col("uf")
    partition_value = (
        F.when(is_full_match(uf, _STATE_CODE_PATTERN), uf)
        .when(
            is_full_match(uf, _MALFORMED_STATE_PATTERN), F.concat(F.lit("x"), F.hex(uf))
        )
        .otherwise(_FALLBACK_PARTITION)
    )
    partitioned_df = rows.withColumn(_STATE_PARTITION_COLUMN, partition_value).hint(
        "rebalance", _STATE_PARTITION_COLUMN
    )
    writer = partitioned_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(_STATE_PARTITION_COLUMN).parquet(path)
    return (
        rows.sparkSession.read.schema(partitioned_df.schema)
        .parquet(path)
        .drop(_STATE_PARTITION_COLUMN)
    )


def read_by_state(spark: SparkSession, path: str, uf: str | None = None) -> DataFrame:
    """Read a state-partitioned layer in full, or only the rows for ``uf`` from their partition."""
    if uf is None:
        return spark.read.parquet(path).drop(_STATE_PARTITION_COLUMN)
    return spark.read.parquet(_state_partition_path(path, uf)).filter(F.col("uf") == uf)


def overwrite_state_partition(rows: DataFrame, path: str, uf: str) -> None:
    """Overwrite one state's data with the matching ``rows``, leaving other partitions untouched.

    The new rows are materialized before the overwrite, so they may depend on the existing data.
    """
    spark = rows.sparkSession
    partition_path = _state_partition_path(path, uf)
    matches_state = F.col("uf").eqNullSafe(uf)
    partition_df = rows.filter(matches_state)
    if partition_path.endswith(_FALLBACK_PARTITION) and storage.exists(
        spark, partition_path
    ):
        partition_df = partition_df.unionByName(
            spark.read.parquet(partition_path).filter(~matches_state)
        )
    write_layer(storage.materialize(partition_df, "state"), partition_path)


def _state_partition_path(path: str, uf: str) -> str:
    partition_value = _FALLBACK_PARTITION
    if re.fullmatch(_STATE_CODE_PATTERN, uf):
        partition_value = uf
    elif re.fullmatch(_MALFORMED_STATE_PATTERN, uf):
        partition_value = f"x{uf.encode().hex().upper()}"
    return storage.join(path, f"{_STATE_PARTITION_COLUMN}={partition_value}")
