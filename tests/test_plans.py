"""Test physical plan properties that matter for performance at scale."""

import re

import pytest

from firmroll.jobs import JOBS
from firmroll.models import forecast
from firmroll.operators import changes, kpis, layers, profile, records
from firmroll.plans import inputs
from firmroll.schema import REPORT_DAY
from firmroll.sources import storage

# Jobs that scan the extract once, mapped to the expected column count after pruning.
SINGLE_SCAN_JOBS = {
    "age_distribution": 5,
    "approx_age_quantiles": 4,
    "approx_frequent_contacts": 4,
    "cohort_survival": 6,
    "company_rollup": 7,
    "completeness_by_state": 30,
    "geography_rollup": 4,
    "invalid_identifiers": 5,
    "kpis_by_state": 6,
    "monthly_openings_closures": 6,
    "raw_quality_report": 10,
    "secondary_activity_counts": 6,
    "shared_addresses": 7,
    "standardize_contacts": 10,
    "unknown_codes": 5,
}


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.debug.maxToStringFields", 1000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def assert_one_plain_scan(plan, columns):
    (read_schema,) = re.findall(r"ReadSchema: struct<(cnpj_basico.*)>", plan)
    assert len(read_schema.split(",")) == columns
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(("job", "columns"), SINGLE_SCAN_JOBS.items())
def test_single_pruned_scan_without_python_udfs_or_forced_broadcast(
    spark, small_tables, plan_of, job, columns
):
    assert_one_plain_scan(plan_of(JOBS[job](spark, small_tables)), columns)


def test_gold_plan_pushes_down_filters_and_has_no_shuffle(spark, small_tables, plan_of):
    plan = plan_of(inputs.compute_gold_rows(spark, small_tables))
    assert (
        "PushedFilters: [IsNotNull(cnpj_basico), IsNotNull(uf), IsNotNull(municipio)]"
        in plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize("report", [profile.table_profile, kpis.summary])
def test_daily_reports_scan_gold_once(spark, small_tables, plan_of, report):
    assert (
        plan_of(report(inputs.compute_gold_rows(spark, small_tables))).count(
            "ReadSchema"
        )
        == 1
    )


def test_gold_plan_parses_each_csv_line_once(spark, small_tables, plan_of):
    parsed_df = records.parse(inputs.line_rows(spark, small_tables))
    plan = plan_of(layers.gold(parsed_df, REPORT_DAY))
    assert plan.count("from_csv") == 1
    assert "StringEndsWith(file_name,.csv)" in plan
    assert "Exchange" not in plan


def test_older_versions_are_dropped_before_the_shuffle(spark, small_tables, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        changes.get_latest_records(inputs.read_updates(spark, small_tables))
    )


@pytest.mark.parametrize("job", ["column_top_values", "top_activities"])
def test_totals_and_rankings_share_one_shuffle(spark, small_tables, plan_of, job):
    result_df = JOBS[job](spark, small_tables)
    result_df.collect()
    assert "ReusedExchange" in plan_of(result_df)


def test_forecast_scans_four_columns_once(spark, small_tables, plan_of, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, purpose):
        plans.append(plan_of(df))
        return storage.materialize(df, purpose)

    monkeypatch.setattr(forecast, "materialize", capture_plan_and_materialize)
    plans.append(plan_of(JOBS["forecast_openings"](spark, small_tables)))
    assert_one_plain_scan("".join(plans), columns=4)


def test_extracts_are_compared_by_key_and_row_hash(
    spark, small_tables, plan_of, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df, purpose):
        plans.append(plan_of(df))
        return storage.materialize(df, purpose)

    monkeypatch.setattr(changes, "materialize", capture_plan_and_materialize)
    raw_df = inputs.raw_rows(spark, small_tables)
    assert changes.diff_extracts(raw_df, raw_df).isEmpty()
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plans[0]) == ["5"]
