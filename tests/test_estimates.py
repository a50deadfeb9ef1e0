"""Approximate profiles stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from firmroll.operators.sketches import PERCENTILES
from firmroll.plain_sql import with_shared_views
from firmroll.plans import profiles
from firmroll.schema import COLUMNS
from tests.compare import run_duckdb_query, collect_rows, collect_sorted_values
from tests.tables import read_rows


@pytest.fixture(params=["large_tables", "odd_tables", "empty_tables"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_error_bounds(spark, tables_dir):
    rows = read_rows(tables_dir, "establishments")
    actual = collect_rows(profiles.approx_distinct_profile(spark, tables_dir))
    assert collect_sorted_values(actual, "column_name") == sorted(COLUMNS)
    for stats in actual:
        values = [
            value for row in rows if (value := row[stats["column_name"]]) is not None
        ]
        assert stats["distinct_estimate"] <= stats["non_null"] == len(values)
        assert stats["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.05)


def test_approx_age_quantiles_within_error_bounds(spark, tables_dir):
    sql = """SELECT uf, list(DATE '2025-11-28' - data_abertura) AS days FROM gold
        WHERE data_abertura IS NOT NULL GROUP BY uf"""
    ages = {
        row["uf"]: sorted(row["days"])
        for row in run_duckdb_query(tables_dir, with_shared_views(sql))
    }
    actual = collect_rows(profiles.approx_age_quantiles(spark, tables_dir))
    assert collect_sorted_values(actual, "uf", "pct") == [
        (uf, p) for uf in sorted(ages) for p in PERCENTILES
    ]
    for row in actual:
        days = ages[row["uf"]]
        min_rank = bisect_left(days, row["age_days"]) + 1
        max_rank = bisect_right(days, row["age_days"])
        tolerance = len(days) / 100 + 1
        assert row["row_count"] == len(days)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(days) * row["pct"] / 100 <= max_rank + tolerance
        )


def test_approx_frequent_emails_within_error_bounds(spark, tables_dir):
    sql = """SELECT lower(trim(correio_eletronico, ' ')) AS email FROM usable
        WHERE contains(correio_eletronico, '@')"""
    counts = Counter(
        row["email"] for row in run_duckdb_query(tables_dir, with_shared_views(sql))
    )
    actual = collect_rows(profiles.approx_frequent_contacts(spark, tables_dir))
    total = counts.total()
    frequent_emails = {
        email for email, count in counts.items() if count * 1000 >= total
    }
    assert frequent_emails <= set(collect_sorted_values(actual, "email"))
    for row in actual:
        assert row["total"] == total
        assert counts[row["email"]] * 2000 >= total
        assert abs(row["estimate"] - counts[row["email"]]) * 2000 <= total
