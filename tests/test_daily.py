"""End-to-end tests for the daily job: runs, reruns, failures and recovery."""

import csv
import io
import zipfile
from datetime import date

import pytest

from firmroll.plans import ingest, layers, monitoring, profiles, reports, stages
from firmroll.plans.daily import DailyJob, UnreadableOpenings, daily_registry_run
from firmroll.plans.journal import Delivery
from firmroll.plans.refresh import refresh_ages
from firmroll.plans.stages import TABLES
from firmroll.schema import REPORT_DAY, STAGES
from firmroll.sources.bronze import NoBronzeFile
from firmroll.sources.databases import Catalog, Jdbc
from tests.compare import (
    STATEMENTS,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    collect_sorted_values,
)
from tests.tables import csv_line, file_lines, read_rows, write_tables, make_zip


@pytest.fixture
def delivery(tmp_path):
    """Write two CSV files, one of them zipped, with three valid records and one invalid record."""
    for subdir in ("csv", "zip"):
        (tmp_path / subdir).mkdir()
    (tmp_path / "csv" / "a.csv").write_text(f"{csv_line(1)}\n{csv_line(2, uf=None)}\n")
    (tmp_path / "zip" / "b.zip").write_bytes(
        make_zip(("b.csv", f"{csv_line(3)}\r\n{csv_line(3)}"))
    )
    return Delivery(csv_dir=str(tmp_path / "csv"), zip_dir=str(tmp_path / "zip"))


@pytest.fixture
def job(spark, tmp_path):
    return DailyJob(spark, str(tmp_path / "out"))


def read_run_log(tmp_path):
    (log_path,) = (tmp_path / "out" / stages.RUN_LOG).glob("*.csv")
    return list(csv.DictReader(log_path.read_text().splitlines()))


def read_company_ids(job, table):
    return [
        int(company_id)
        for company_id in collect_sorted_values(
            job.target.read(job.spark, table), "cnpj_basico"
        )
    ]


def unpacked_lines(archive):
    try:
        with zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])) as zip_file:
            members = [
                (entry.filename, zip_file.read(entry)) for entry in zip_file.infolist()
            ]
    except zipfile.BadZipFile:
        return []
    text = b"\n".join(data for name, data in members if name.endswith(".csv")).decode(
        "latin-1"
    )
    return file_lines(
        f"{archive['archive_name']}.csv", *text.replace("\r\n", "\n").split("\n")
    )


@pytest.mark.parametrize("data", ["small_tables", "odd_tables"])
def test_gold_includes_records_from_all_files_and_valid_archives(
    spark, request, tmp_path, data
):
    tables_dir = request.getfixturevalue(data)
    lines = read_rows(tables_dir, "bronze_lines")
    for archive in read_rows(tables_dir, "landed_archives"):
        lines += (
            unpacked_lines(archive) if archive["archive_name"].endswith(".zip") else []
        )
    gold_sql = f"SELECT * EXCLUDE (file_name, line_no) FROM ({STATEMENTS['stream_bronze_to_gold']})"
    expected = run_duckdb_query(write_tables(tmp_path, bronze_lines=lines), gold_sql)
    assert_same_rows(daily_registry_run(spark, tables_dir), expected)


def test_run_writes_tables_and_log_for_downstream_jobs(spark, job, delivery, tmp_path):
    job.run(delivery, REPORT_DAY)

    assert [read_company_ids(job, table) for table in TABLES] == [[1, 2, 3, 3]] * 2 + [
        [1, 3, 3]
    ] * 2
    profile_df = spark.read.parquet(job.path(stages.PROFILE))
    assert set(collect_sorted_values(profile_df, "total_rows", "total_columns")) == {
        (3, 34)
    }
    log = read_run_log(tmp_path)
    assert [row["task"] for row in log] == list(STAGES)
    assert [row["registros_processados"] for row in log] == [
        "2",
        "4",
        "3",
        "3",
        "3",
        "3",
    ]
    assert all(
        row["inicio"] < row["fim"] and float(row["throughput_reg_s"]) > 0 for row in log
    )

    summary_df = monitoring.run_summary(spark, job.output_dir)
    state_counts_df = reports.state_count_report(spark, job.output_dir)
    assert collect_sorted_values(summary_df, "run_id", "attempts", "restart_task") == [
        (1, 6, None)
    ]
    assert collect_rows(state_counts_df) == [{"uf": "SP", "count": 3, "position": 1}]


def test_rerun_replaces_previously_loaded_data(job, delivery, tmp_path):
    job.run(delivery, REPORT_DAY)
    (tmp_path / "zip" / "b.zip").write_bytes(
        make_zip(("notes.txt", ""), ("c.csv", csv_line(5)))
    )
    assert job.run(delivery, REPORT_DAY).run_id == 2
    assert [read_company_ids(job, table) for table in TABLES] == [[1, 2, 5]] * 2 + [
        [1, 5]
    ] * 2


def test_run_without_input_files_fails_before_writing_layers(
    spark, empty_tables, tmp_path
):
    with pytest.raises(NoBronzeFile):
        daily_registry_run(spark, empty_tables, str(tmp_path / "out"))
    assert not (tmp_path / "out" / stages.LAYERS).exists()
    assert [bool(row["inicio"]) for row in read_run_log(tmp_path)] == [True] + [
        False
    ] * 5


def test_invalid_date_fails_in_strict_mode_and_is_counted_otherwise(
    job, delivery, tmp_path
):
    (tmp_path / "csv" / "c.csv").write_text(
        csv_line(4, data_inicio_atividade="00000000")
    )
    with pytest.raises(UnreadableOpenings):
        DailyJob(job.spark, job.output_dir, strict=True).run(delivery, REPORT_DAY)
    assert not list(tmp_path.rglob(stages.GOLD))
    assert [bool(row["fim"]) for row in read_run_log(tmp_path)] == [True] * 3 + [
        False
    ] * 3
    with pytest.raises(UnreadableOpenings):
        job.resume()
    assert job.run(delivery).last_attempt(STAGES[3]).counts == {
        "unreadable_openings": 1
    }


def test_resume_retries_only_failed_stage_and_preserves_run_date(spark, job, delivery):
    class FailingEnrichJob(DailyJob):
        def enrich(self, run):
            partial_df = spark.read.parquet(self.layer(run, stages.CLEAN)).limit(1)
            stages.write_gold(partial_df, self.layer(run, stages.GOLD), run.day)
            raise InterruptedError

    with pytest.raises(InterruptedError):
        FailingEnrichJob(spark, job.output_dir).run(delivery, date(2015, 3, 1))
    run = job.resume()

    assert [attempt.task for attempt in run.attempts] == [*STAGES[:4], *STAGES[3:]]
    assert collect_sorted_values(
        job.target.read(spark, stages.GOLD), "idade_em_anos"
    ) == [3, 3, 3]
    assert job.resume().attempts == run.attempts


def test_resume_rebuilds_layer_with_missing_file(job, delivery, tmp_path):
    job.run(delivery, REPORT_DAY)
    next(tmp_path.rglob(f"{stages.RAW}/*.parquet")).unlink()
    assert [attempt.task for attempt in job.resume().attempts] == [*STAGES, *STAGES[1:]]
    assert [read_company_ids(job, table) for table in TABLES] == [[1, 2, 3, 3]] * 2 + [
        [1, 3, 3]
    ] * 2


def test_resume_fails_without_previous_run(job):
    with pytest.raises(FileNotFoundError, match="no run"):
        job.resume()


def test_tables_retain_last_successful_load_after_stage_failures(
    spark, job, delivery, tmp_path
):
    job.run(delivery, REPORT_DAY)
    (tmp_path / "zip" / "b.zip").write_bytes(make_zip(("c.csv", csv_line(5))))
    for stage in ("extract", "load_raw", "clean", "enrich", "report"):
        failing_job = DailyJob(spark, job.output_dir)

        def run_stage_then_fail(run):
            getattr(job, stage)(run)
            raise InterruptedError

        setattr(failing_job, stage, run_stage_then_fail)
        with pytest.raises(InterruptedError):
            (
                failing_job.run(delivery, REPORT_DAY)
                if stage == "extract"
                else failing_job.resume()
            )
        assert [read_company_ids(job, table) for table in TABLES] == [
            [1, 2, 3, 3]
        ] * 2 + [[1, 3, 3]] * 2
    job.resume()
    assert [read_company_ids(job, table) for table in TABLES] == [[1, 2, 5]] * 2 + [
        [1, 5]
    ] * 2

    assert job.run(delivery, REPORT_DAY).slot == 1
    assert [path.partition("/out/")[2] for path in job.superseded_folders()] == [
        *("bronze/000001-1", "bronze/000002-1", "bronze/000002-2"),
        *("layers/2/gold", "layers/2/silver_clean", "layers/2/silver_raw"),
    ]


def test_gold_and_audits_include_all_landed_files(spark, job, delivery, tmp_path):
    (tmp_path / "csv" / "_c.csv").write_text(csv_line(4))
    # The short line is intentionally malformed.
    (tmp_path / "zip" / "_d.zip").write_bytes(
        make_zip(("d.csv", f"{csv_line(5)}\n6,short"))
    )
    (tmp_path / "zip" / "empty.zip").touch()
    run = job.run(delivery, REPORT_DAY)
    assert read_company_ids(job, stages.GOLD) == [1, 3, 3, 4, 5]
    assert run.last_attempt(STAGES[0]).counts["broken_archives"] == 1

    job_args = (spark, job.output_dir)
    assert collect_sorted_values(
        ingest.quarantine_malformed_lines(*job_args), "line_text"
    ) == ["6,short"]
    assert collect_sorted_values(
        ingest.bronze_load_audit(*job_args), "malformed_rows"
    ) == [0, 0, 0, 1]
    assert collect_sorted_values(
        ingest.bronze_file_inventory(*job_args), "record_count"
    ) == [1, 2, 2, 2]
    assert "registros" in collect_sorted_values(
        profiles.numeric_stats_long(*job_args), "column_name"
    )
    assert collect_sorted_values(
        layers.publish_layer_tables(*job_args), "row_count"
    ) == [5, 5, 7, 7]


def test_resume_writes_to_original_target(spark, job, tmp_path):
    (tmp_path / "csv").mkdir()
    late_sources = Delivery(csv_dir=str(tmp_path / "csv"))
    # The URL and password are dummy values; no connection is made.
    jdbc_target = Jdbc("jdbc:postgresql://db.example/registry", {"password": "made-up"})
    with pytest.raises(NoBronzeFile):
        DailyJob(spark, job.output_dir, jdbc_target).run(late_sources)
    with pytest.raises(ValueError, match="Jdbc"):
        job.resume()
    journal = "".join(path.read_text() for path in tmp_path.rglob("*.json"))
    assert "made-up" not in journal and "db.example" not in journal

    with pytest.raises(NoBronzeFile):
        DailyJob(
            spark, job.output_dir, Catalog(str(tmp_path / "tables"), "elsewhere")
        ).run(late_sources)
    (tmp_path / "csv" / "a.csv").write_text(csv_line(8))
    job.resume()
    assert collect_sorted_values(spark.table("elsewhere.gold"), "cnpj_basico") == [
        "00000008"
    ]


def test_refresh_publishes_updated_ages_without_source_files(
    spark, job, delivery, tmp_path
):
    job.run(delivery, REPORT_DAY)
    (tmp_path / "csv" / "a.csv").unlink()
    for _ in range(2):
        summary_df = refresh_ages(spark, job.output_dir, date(2032, 3, 1))
        assert (
            collect_sorted_values(summary_df, "row_count", "mean_age") == [(3, 20)] * 3
        )
        assert (
            collect_sorted_values(job.target.read(spark, stages.GOLD), "idade_em_anos")
            == [20] * 3
        )
    assert read_company_ids(job, stages.RAW) == [1, 2, 3, 3]
    assert [path.partition("/out/")[2] for path in job.superseded_folders()] == [
        "layers/1/gold",
        "layers/2/gold",
    ]
