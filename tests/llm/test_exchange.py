"""Tests for summing arrays across Spark tasks."""

import numpy as np
import pytest

from firmroll.llm.exchange import sum_over_tasks


@pytest.mark.parametrize("sent_as", [np.float32, np.float64])
@pytest.mark.parametrize("rows", [0, 3, 100])
def test_sum_includes_each_task_once_per_chunk(spark, sent_as, rows):
    pattern = np.concatenate([np.arange(9000), np.zeros(20_000), [-1]])

    def compute_partial_sum(batches):
        return pattern * sum(batch.num_rows for batch in batches)

    total = sum_over_tasks(
        spark.range(rows, numPartitions=5), compute_partial_sum, len(pattern), sent_as
    )
    assert np.array_equal(total, pattern * rows)
