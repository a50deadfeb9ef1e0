"""Test profiling of arbitrary schemas and boundary cases in drift detection."""

from decimal import Decimal

import pytest

from firmroll.operators import profile
from tests.compare import collect_sorted_values
from tests.tables import create_input_df, record, update


def test_profile_handles_any_numeric_type_and_column_name(spark):
    schema = "`a.b` tinyint, `c d` decimal(38,0), text string"
    df = spark.createDataFrame(
        [(1, Decimal("9" * 38), "ç"), (3, Decimal("9" * 38), "")], schema
    )
    actual = collect_sorted_values(
        profile.table_profile(df), "position", "column_name", "size_bytes", "mean"
    )
    assert actual == [(1, "a.b", 2, 2.0), (2, "c d", 76, 1e38), (3, "text", 2, None)]


def test_string_only_table_has_profile_but_no_numeric_statistics(spark):
    df = create_input_df(spark, "activities", [{"cnae": "1"}])
    profile_df = profile.table_profile(df)
    assert collect_sorted_values(profile_df, "null_count", "value_count") == [
        (0, None),
        (1, None),
    ]
    assert "void" not in dict(profile_df.dtypes).values()
    with pytest.raises(ValueError, match="no numeric column"):
        profile.compute_numeric_statistics(df)


def test_null_rate_change_exactly_at_threshold_is_not_drift(spark):
    def make_fields(index, fax_count, cep_count):
        return {
            "fax": "1" if index < fax_count else None,
            "cep": "1" if index < cep_count else None,
        }

    baseline_df = create_input_df(
        spark, "establishments", [record(**make_fields(n, 7, 7)) for n in range(10)]
    )
    updates = [update(n, 0, **make_fields(n, 6, 5)) for n in range(10)]
    drift_df = profile.detect_null_rate_drift(
        baseline_df, create_input_df(spark, "establishment_updates", updates)
    )
    assert collect_sorted_values(drift_df.filter("drifted"), "column_name") == ["cep"]
