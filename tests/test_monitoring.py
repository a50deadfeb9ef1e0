"""Test stage monitoring reports against hand-computed results."""

import pytest

from firmroll.operators import monitoring
from firmroll.schema import STAGES
from tests.compare import collect_rows, collect_sorted_values
from tests.tables import attempt, create_input_df


def test_attempt_exactly_at_threshold_is_not_an_anomaly(spark):
    metrics_by_feed = {"edge": (0.3, 50), "beyond": (0.300001, 49)}
    rows = []
    for feed, (seconds, record_count) in metrics_by_feed.items():
        rows += [
            attempt(len(rows) + day, 0.1, feed=feed, registros=100) for day in range(3)
        ]
        rows.append(attempt(len(rows), seconds, feed=feed, registros=record_count))
    anomalies_df = monitoring.detect_anomalies(
        create_input_df(spark, "stage_runs", rows)
    )
    assert collect_sorted_values(anomalies_df, "feed", "kind") == [
        ("beyond", "few_records"),
        ("beyond", "slow"),
    ]


def test_failed_retry_marks_stage_for_restart(spark):
    rows = [
        attempt(1, 5, task=STAGES[0]),
        attempt(1, 5, task=STAGES[1]),
        attempt(1, None, task=STAGES[1], try_number=2),
    ]
    summary_df = monitoring.summarize_runs(
        create_input_df(spark, "stage_runs", rows * 2)
    )
    actual = collect_sorted_values(
        summary_df, "attempts", "busy_seconds", "slowest_task", "restart_task"
    )
    assert actual == [(3, 10.0, STAGES[0], STAGES[1])]


def test_duration_quantiles_are_interpolated(spark):
    rows = [attempt(day, seconds) for day, seconds in enumerate([40, None, 10, 20, 30])]
    (trend,) = collect_rows(
        monitoring.compute_resource_trends(create_input_df(spark, "stage_runs", rows))
    )
    assert (trend["attempts"], trend["failed"]) == (5, 1)
    assert (trend["median_seconds"], trend["p95_seconds"]) == pytest.approx((25, 38.5))
