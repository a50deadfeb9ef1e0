"""Broadcast a fixed-size model to tasks and sum the arrays they return."""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.session import get_shuffle_partitions

Model = TypeVar("Model")

# Arrays are shuffled in parts of this many elements. All-zero parts are skipped.
_PART_SIZE = 8192

# Number of tasks whose parts are combined per group in the first of the two reduce stages.
_TASKS_PER_REDUCE_GROUP = 1024

_PARTS_ARROW_SCHEMA = pa.schema([("part", pa.int32()), ("values", pa.binary())])
_PARTS_SPARK_SCHEMA = "part int, values binary"


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model with its class definition and return a loader for task-local copies."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)


def sum_over_tasks(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    wire_dtype: type[np.floating] = np.float64,
) -> np.ndarray:
    """Apply ``summarize`` to each partition and sum the resulting 1-D arrays of length ``size``.

    Executors sum the arrays part by part in a two-stage tree reduction. Only the total is
    collected, so the data sent to the driver does not grow with the number of tasks. Empty
    partitions are skipped. Values are serialized as ``wire_dtype`` but always summed in float64.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            values = summarize(chain([first_batch], batches))
            parts = np.split(values, range(_PART_SIZE, size, _PART_SIZE))
            yield from _serialize_parts(dict(enumerate(parts)), wire_dtype)

    def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, packed in zip(batch["part"].to_pylist(), batch["values"]):
                values = np.frombuffer(packed.as_buffer(), wire_dtype)
                sums[part] = np.add(sums.get(part, 0), values, dtype=np.float64)
        return _serialize_parts(sums, wire_dtype)

    reduce_group = (F.spark_partition_id() / _TASKS_PER_REDUCE_GROUP).cast("int")
    parts = df.mapInArrow(summarize_partition, _PARTS_SPARK_SCHEMA).withColumn(
        "lane", reduce_group
    )
    # Assign parts round-robin: with so few keys, hash partitioning would spread them unevenly.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    reduce_key = F.col("lane") * -(-size // _PART_SIZE) + F.col("part")
    partial_sums = parts.repartitionById(
        n_partitions, reduce_key % n_partitions
    ).mapInArrow(sum_parts, _PARTS_SPARK_SCHEMA)
    final_sums = partial_sums.repartition("part").mapInArrow(
        sum_parts, _PARTS_SPARK_SCHEMA
    )
    total = np.zeros(size)
    for part, values in final_sums.collect():
        total[part * _PART_SIZE : (part + 1) * _PART_SIZE] = np.frombuffer(
            values, wire_dtype
        )
    return total


def _serialize_parts(
    parts: dict[int, np.ndarray], wire_dtype: type[np.floating]
) -> Iterator[pa.RecordBatch]:
    for part, values in parts.items():
        if values.any():
            yield pa.record_batch(
                [[part], [values.astype(wire_dtype).tobytes()]],
                schema=_PARTS_ARROW_SCHEMA,
            )
