"""Edge case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from firmroll.jobs import JOBS
from firmroll.schema import STAGES
from tests.compare import assert_same_rows
from tests.tables import JUNE, attempt, record, update, write_tables


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job and compares the selected columns with the expected rows."""

    def assert_job_output(job, columns, expected, **tables):
        actual_df = JOBS[job](spark, write_tables(tmp_path, **tables)).select(
            columns.split()
        )
        assert_same_rows(
            actual_df,
            [dict(zip(columns.split(), row, strict=True)) for row in expected],
        )

    return assert_job_output


def make_lifespan_record(opening_date, closure_date=None, **fields):
    status = (
        {"situacao_cadastral": "08", "data_situacao_cadastral": closure_date}
        if closure_date
        else {}
    )
    return record(data_inicio_atividade=opening_date, **status, **fields)


def test_activity_pairs_are_counted_once_per_row(check):
    a, b, c = "1111111", "2222222", "3333333"
    activity_codes = [
        (a, f"{b}, {b},{a}"),
        (b, f" {a} ,,{c}"),
        (c, None),
        (f" {a}", "12"),
    ]
    check(
        "activity_pairs",
        "cnae_a cnae_b together rows_a rows_b lift",
        [(a, b, 2, 2, 2, 1.5), (a, c, 1, 2, 2, 0.75), (b, c, 1, 2, 2, 0.75)],
        establishments=[
            record(cnae_fiscal_principal=primary, cnae_fiscal_secundaria=secondary)
            for primary, secondary in activity_codes
        ],
    )


def test_closure_on_horizon_date_does_not_count_as_survival(check):
    check(
        "cohort_survival",
        "opening_year horizon_years observed survived survival_rate",
        [(2023, 1, 2, 1, 0.5), (2023, 2, 2, 0, 0.0), (2024, 1, 1, 1, 1.0)],
        establishments=[
            make_lifespan_record("20230101", "20240101"),
            make_lifespan_record("20230101", "20240102"),
            make_lifespan_record("20230101", "20221231"),
            make_lifespan_record("20240531"),
            make_lifespan_record("20240601"),
        ],
    )


def test_closure_before_opening_does_not_reduce_stock(check):
    check(
        "monthly_openings_closures",
        "month_start openings closures stock",
        [(date(2020, 1, 1), 3, 1, 2), (date(2020, 3, 1), 0, 1, 1)],
        establishments=[
            make_lifespan_record("20200115", "20200115"),
            make_lifespan_record("20200115", "20200114"),
            make_lifespan_record("20200131", "20200301"),
            make_lifespan_record("20200230", "20200401"),
        ],
    )


def test_missing_prior_year_counts_as_zero_and_peak_ties_use_earliest_year(check):
    years = [2010, 2010, 2011, 2013, 2013]
    check(
        "openings_by_year",
        "opening_year openings still_active change_from_prior is_peak",
        [(2010, 2, 2, 2, True), (2011, 2, 1, 0, False), (2013, 2, 2, 2, False)],
        establishments=[
            make_lifespan_record("20110101", "20120101"),
            *(make_lifespan_record(f"{year}0601") for year in years),
        ],
    )


def test_head_office_with_null_cnpj_ordem_sorts_last(check):
    check(
        "company_rollup",
        "row_count establishments active_establishments head_offices states first_opening head_uf",
        [(4, 2, 1, 1, 3, date(2001, 2, 3), "RJ"), (1, 1, 1, 0, 1, None, None)],
        establishments=[
            record(cnpj_ordem=None, uf="AC", data_inicio_atividade="20010203"),
            record(uf="SP"),
            record(uf="RJ", situacao_cadastral="08"),
            record(
                cnpj_ordem="0000",
                identificador_matriz_filial="2",
                situacao_cadastral="2",
            ),
            record(2, identificador_matriz_filial=None, data_inicio_atividade="0"),
        ],
    )


def test_geography_rollup_counts_distinct_companies_at_each_level(check):
    check(
        "geography_rollup",
        "uf municipio nome establishments companies active parent_share",
        [
            ("SP", "0001", "Vila", 3, 2, 2, 0.75),
            ("SP", "0002", None, 1, 1, 1, 0.25),
            ("SP", None, None, 4, 2, 3, 1.0),
            (None, None, None, 4, 2, 3, None),
        ],
        establishments=[
            *[record()] * 2,
            record(municipio="0002"),
            record(2, situacao_cadastral=None),
        ],
        municipalities=[{"municipio": "0001", "nome": "Vila", "uf": "RJ"}],
    )


def test_tied_activities_are_ranked_by_code(check):
    rows = [
        record(cnae_fiscal_principal=code) for code in ("d", "d", "c", "b", "B", None)
    ]
    check(
        "top_activities_by_municipality",
        "municipio position cnae local_share location_quotient",
        [
            ("0001", 1, "d", 0.4, 0.8),
            ("0001", 2, "B", 0.2, 1.2),
            ("0001", 3, "b", 0.2, 1.2),
            ("0002", 1, "d", 1.0, 2.0),
        ],
        establishments=[*rows, record(municipio="0002", cnae_fiscal_principal="d")],
    )


def test_address_matching_normalizes_case_and_whitespace_but_not_accents(check):
    addresses = [
        (1, " São  João", "7"),
        (1, "SÃO JOÃO", "7"),
        (2, "são joão ", "7"),
        (3, "SAO JOAO", "7"),
    ]
    addresses += [
        (company, "SÃO JOÃO", house_number)
        for company in (4, 5)
        for house_number in ("00", "S/N")
    ]
    check(
        "shared_addresses",
        "street numero companies establishments activities",
        [("SÃO JOÃO", "7", 2, 3, 1)],
        establishments=[
            record(company, logradouro=street, numero=house_number)
            for company, street, house_number in addresses
        ],
    )


def test_month_end_kpis_include_entire_last_day_and_skip_months_without_updates(check):
    june_end = date(2025, 6, 30)
    august_end = date(2025, 8, 31)
    check(
        "month_end_kpis",
        "month_end uf establishments active inactive unknown_status",
        [
            (june_end, "RJ", 1, 0, 1, 0),
            (june_end, "SP", 1, 1, 0, 0),
            (august_end, "SP", 2, 1, 0, 1),
        ],
        establishments=[record(), record(), record(cnpj_dv=None)],
        establishment_updates=[
            update(1, 29.999, uf="MG"),
            update(2, 29.999, uf="RJ", situacao_cadastral="08"),
            update(3, 40, uf=None),
            update(4, 61, situacao_cadastral=None),
        ],
    )


def test_field_is_changed_only_if_it_differs_from_all_base_rows(check):
    check(
        "changed_fields",
        "update_id change_type changed_columns versions",
        [(2, "changed", "fax", 2), (3, "unchanged", "", 1), (4, "new", "", 1)],
        establishments=[record(), record(uf="RJ"), record(2)],
        establishment_updates=[
            update(1, 0, cep="1"),
            *[update(2, 0, uf="RJ", fax="")] * 2,
            update(3, 0, company=2),
            update(4, 0, company=3),
        ],
    )


def test_unknown_codes_include_empty_strings_but_not_nulls(check):
    check(
        "unknown_codes",
        "problem code row_count companies",
        [
            ("municipality", "1", 1, 1),
            ("state", "0001", 1, 1),
            ("primary_activity", "", 1, 1),
            ("secondary_activity", "9", 2, 1),
        ],
        establishments=[
            record(
                municipio="1",
                cnae_fiscal_principal=None,
                cnae_fiscal_secundaria="9, 9,,5611201",
            ),
            record(uf="RJ", cnae_fiscal_principal="", cnae_fiscal_secundaria="9"),
        ],
        municipalities=[{"municipio": "0001", "nome": "Vila", "uf": "SP"}],
        activities=[{"cnae": "5611201", "descricao": "Restaurantes"}],
    )


def test_null_and_empty_string_count_as_distinct_versions(check):
    check(
        "repeated_identifiers",
        "cnpj_basico row_count versions differing_columns",
        [("00000001", 3, 2, "fax"), ("00000002", 2, 1, "")],
        establishments=[
            record(fax=""),
            record(4),
            *[record(), record(2), record(3, cnpj_dv=None)] * 2,
        ],
    )


def test_row_can_fail_multiple_quality_rules(check):
    failure_counts = {
        "missing_required": 1,
        "bad_identifier": 2,
        "bad_status": 1,
        "missing_opening": 1,
    }
    failure_counts |= {
        "bad_opening": 1,
        "future_opening": 1,
        "status_before_opening": 1,
    }
    check(
        "raw_quality_report",
        "rule_name failed_rows failed_share",
        [
            (rule, n, n / 4)
            for rule, n in (failure_counts | {"bad_activity": 0, "bad_cep": 1}).items()
        ],
        establishments=[
            make_lifespan_record(
                None, uf=None, cnpj_dv=None, cnae_fiscal_principal=None
            ),
            make_lifespan_record(
                "20190229", cnpj_ordem="1", situacao_cadastral="2", cep=""
            ),
            make_lifespan_record("20251129", "20251128"),
            make_lifespan_record("20251128", "20251128"),
        ],
    )


def test_only_failures_after_last_success_are_open(check):
    last_success = JUNE + timedelta(days=2, seconds=10)
    check(
        "stream_run_monitor",
        "feed attempts failed last_run_id last_success last_records open_failures",
        [("main", 3, 2, 3, last_success, 7, 1), ("other", 1, 1, 4, None, None, 1)],
        stage_runs=[
            *[attempt(3, None)] * 2,
            attempt(2, registros=7),
            attempt(1, None),
            attempt(4, None, feed="other"),
        ],
    )


def test_load_is_attributed_to_its_completion_date(check):
    load_stage = {"task": STAGES[-1]}
    seconds_per_day = 24 * 3600
    check(
        "missed_daily_loads",
        "feed first_day missed_days runs_tried ongoing",
        [
            ("main", date(2025, 6, 1), 1, 1, False),
            ("main", date(2025, 6, 4), 3, 0, False),
            ("main", date(2025, 6, 8), 3, 2, True),
            ("stepped", date(2025, 6, 6), 5, 1, True),
        ],
        stage_runs=[
            attempt(0, seconds_per_day, **load_stage),
            attempt(2, **load_stage),
            attempt(6, **load_stage),
            *[attempt(8, None, **load_stage)] * 2,
            attempt(9, 3 * seconds_per_day, **load_stage),
            attempt(5, -3 * seconds_per_day, feed="stepped", **load_stage),
        ],
    )


def test_mart_preserves_duplicates_and_records_without_codes(check):
    matched_row = ("Vila", "5611201", "Restaurantes", True)
    unmatched_row = ("Vila", "1111111", None, False)
    check(
        "publish_registry_mart",
        "nome cnae descricao is_primary",
        [
            matched_row,
            matched_row,
            unmatched_row,
            unmatched_row,
            (None, None, None, None),
        ],
        establishments=[
            *[record(cnae_fiscal_secundaria="5611201, 1111111,x")] * 2,
            record(municipio="", cnae_fiscal_principal=None),
        ],
        municipalities=[{"municipio": "0001", "nome": "Vila", "uf": "RJ"}],
        activities=[{"cnae": "5611201", "descricao": "Restaurantes"}],
    )
