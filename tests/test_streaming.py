"""Tests that streams match batch results regardless of batching, arrival order or restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from firmroll.jobs import JOBS
from firmroll.plans.daily import daily_registry_run
from firmroll.plans.journal import Delivery, Outcome, Run
from firmroll.schema import NOT_INFORMED, REPORT_DAY
from firmroll.sources.snapshots import ExtractChangedError
from firmroll.sources.tables import stream_table
from firmroll.streaming import (
    bronze_to_gold,
    daily_intake,
    deactivation_alerts,
    state_kpis,
)
from tests import odd_data
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_values
from tests.tables import (
    add_table_file,
    csv_line,
    landed_archive_row,
    record,
    update,
    write_tables,
    make_zip,
)

UPDATES_TABLE = "establishment_updates"
STREAMED_TABLES = {
    "stream_bronze_to_gold": "bronze_lines",
    "stream_state_kpis": UPDATES_TABLE,
    "stream_daily_intake": UPDATES_TABLE,
    "stream_deactivation_alerts": UPDATES_TABLE,
    "stream_run_monitor": "stage_runs",
}


def remove_last_batch_commit(output_dir):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(output_dir).glob("*/checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (last_commit, *commits_dir.glob(f".{last_commit.name}.*")):
        path.unlink()


@pytest.mark.parametrize(("job", "table"), STREAMED_TABLES.items())
def test_stream_matches_sql_with_out_of_order_rows_and_batch_replay(
    spark, tmp_path, job, table
):
    tables = odd_data.tables(seed=1)
    rows = tables.pop(table)
    tables_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    for batch_index in range(3):
        add_table_file(tables_dir, table, rows[batch_index::3])
        result_df = JOBS[job](spark, tables_dir, output_dir)
        if batch_index == 1:
            remove_last_batch_commit(output_dir)
    assert_matches_sql(result_df, job, tables_dir)


def test_incremental_archive_ingestion_matches_daily_run_gold(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for batch_index in range(2):
        add_table_file(
            tables_dir,
            "landed_archives",
            odd_data.tables()["landed_archives"][batch_index::2],
        )
        streamed_df = JOBS["stream_archives_to_gold"](spark, tables_dir, output_dir)
        remove_last_batch_commit(output_dir)
    without_lineage_df = streamed_df.drop(
        "archive_name", "member_no", "file_name", "line_no"
    )
    assert_same_rows(without_lineage_df, daily_registry_run(spark, tables_dir))


def test_stream_preserves_lineage_and_reports_corrupt_archives(spark, tmp_path):
    member_name = "pasta ç/" + "long " * 40 + ".csv"
    valid_zip = make_zip(("notes", "x"), (member_name, f"\n{csv_line()}"))
    # The second archive is intentionally truncated.
    tables_dir = write_tables(
        tmp_path,
        landed_archives=[
            landed_archive_row("a.zip", valid_zip),
            landed_archive_row("b.zip", valid_zip[:-9]),
        ],
    )
    gold_df = bronze_to_gold.stream_archives_to_gold(
        spark, tables_dir, str(tmp_path / "out")
    )
    rejects_df = bronze_to_gold.read_rejects(
        spark, str(tmp_path / "out" / "gold_from_archives")
    )
    assert collect_sorted_values(
        gold_df, "archive_name", "member_no", "file_name", "line_no"
    ) == [("a.zip", 1, member_name, 2)]
    assert collect_sorted_values(rejects_df, "archive_name") == ["b.zip"]


def get_input_records_per_stage(spark):
    """Return input record counts by stage ID for recent stages retained in the status store."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = context.statusStore().stageList(
        None, False, False, no_quantiles, jvm.java.util.ArrayList()
    )
    recent_stages = (stages.apply(i) for i in range(min(stages.size(), 200)))
    return {stage.stageId(): stage.inputRecords() for stage in recent_stages}


@pytest.mark.parametrize("job", ["stream_state_kpis", "stream_deactivation_alerts"])
def test_single_update_avoids_full_scan_and_changed_base_is_rejected(
    spark, tmp_path, job
):
    tables_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    base_row_count = 600_000
    fields = {name: F.lit(value).cast("string") for name, value in record().items()}
    base_df = spark.range(base_row_count).withColumns(
        fields | {"cnpj_basico": F.lpad("id", 8, "0")}
    )
    base_df.drop("id").write.parquet(f"{tables_dir}/establishments.parquet", "append")
    JOBS[job](spark, tables_dir, output_dir)

    add_table_file(
        tables_dir, UPDATES_TABLE, [update(1, 0, situacao_cadastral="08", uf="RJ")]
    )
    last_stage_id = max(get_input_records_per_stage(spark))
    result_df = JOBS[job](spark, tables_dir, output_dir)
    rows_scanned = sum(
        count
        for stage_id, count in get_input_records_per_stage(spark).items()
        if stage_id > last_stage_id
    )
    assert (
        "RJ" in collect_sorted_values(result_df, "uf")
        and 0 < rows_scanned < base_row_count / 5
    )

    add_table_file(tables_dir, "establishments", [record()])
    with pytest.raises(ExtractChangedError):
        JOBS[job](spark, tables_dir, output_dir)


def test_late_update_retracts_alert_and_emits_replacement(spark, tmp_path):
    tables_dir = write_tables(tmp_path, establishments=[record()])
    output_dir = tmp_path / "out"
    for update_id, day in [(1, 9), (2, 5)]:
        add_table_file(
            tables_dir, UPDATES_TABLE, [update(update_id, day, situacao_cadastral="08")]
        )
        alerts_df = deactivation_alerts.stream_deactivation_alerts(
            spark, tables_dir, str(output_dir)
        )
        assert collect_sorted_values(alerts_df, "update_id") == [update_id]
    changelog_df = deactivation_alerts.read_log(
        spark, str(output_dir / "deactivation_alerts")
    )
    assert collect_sorted_values(changelog_df, "update_id", "change") == [
        (1, -1),
        (1, 1),
        (2, 1),
    ]


def test_relocated_establishment_counts_only_in_latest_state(spark, tmp_path):
    tables_dir = write_tables(tmp_path, establishments=[record()] * 2)
    output_dir = tmp_path / "out"
    for out_of_order_update in (update(1, 9, uf="RJ"), update(2, 5, uf="MG")):
        add_table_file(tables_dir, UPDATES_TABLE, [out_of_order_update])
        report_df = state_kpis.stream_state_kpis(spark, tables_dir, str(output_dir))
    current_df = state_kpis.read_records(
        spark, str(output_dir / "state_kpis"), REPORT_DAY
    )
    assert collect_sorted_values(report_df, "uf", "establishments", "updated") == [
        ("RJ", 1, 1)
    ]
    assert collect_sorted_values(current_df, "uf", "update_id") == [("RJ", 1)]


def test_running_query_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    tables_dir = write_tables(tmp_path)
    output_dir = str(tmp_path / "out")
    original_conf = spark.conf.getAll
    query = daily_intake.start(
        stream_table(spark, tables_dir, UPDATES_TABLE), output_dir, "100 milliseconds"
    )
    try:
        for count in (1, 2):
            add_table_file(
                tables_dir,
                UPDATES_TABLE,
                [update(update_id, 0) for update_id in range(count)],
            )
            query.processAllAvailable()
            assert collect_sorted_values(
                daily_intake.read(spark, output_dir), "updates"
            ) == [count]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_ingests_files_regardless_of_modification_time(spark, tmp_path):
    tables_dir = write_tables(tmp_path)
    output_dir = str(tmp_path / "out")
    daily_intake.stream_daily_intake(spark, tables_dir, output_dir)
    os.utime(add_table_file(tables_dir, UPDATES_TABLE, [update(1, 0)]), (10**9, 10**9))
    counts_df = daily_intake.stream_daily_intake(spark, tables_dir, output_dir)
    assert collect_sorted_values(counts_df, "updates") == [1]


def test_rejects_output_tables_that_lag_behind_checkpoint(spark, tmp_path):
    tables_dir = write_tables(tmp_path)
    output_dir = tmp_path / "out"
    daily_intake.stream_daily_intake(spark, tables_dir, str(output_dir))
    max((output_dir / "daily_intake" / "commits").glob("[0-9]*")).unlink()
    add_table_file(tables_dir, UPDATES_TABLE, [update(1, 0)])
    with pytest.raises(StreamingQueryException, match="does not belong"):
        daily_intake.stream_daily_intake(spark, tables_dir, str(output_dir))


def test_stream_ingests_csv_directory_and_fails_on_hidden_files(spark, tmp_path):
    (bronze_dir := tmp_path / "bronze").mkdir()
    for name in ("a 1.csv", "b.csv"):
        (bronze_dir / name).write_bytes(f"{csv_line(1)}\r\n\r\n{csv_line(2)}".encode())
        gold_df = bronze_to_gold.stream_bronze_to_gold(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    expected = [
        (name, line_no, NOT_INFORMED)
        for name in ("a 1.csv", "b.csv")
        for line_no in (1, 3)
    ]
    assert (
        collect_sorted_values(gold_df, "file_name", "line_no", "data_situacao_especial")
        == expected
    )
    (bronze_dir / "_c.csv").write_text(csv_line(3))
    with pytest.raises(ValueError, match="_c.csv"):
        bronze_to_gold.stream_bronze_to_gold(
            spark, str(tmp_path), str(tmp_path / "out")
        )


def test_run_monitor_counts_failed_and_killed_attempts_from_journal(spark, tmp_path):
    def begin_run():
        return Run.begin(
            spark,
            str(tmp_path / "journal"),
            Delivery(),
            REPORT_DAY,
            strict=False,
            target={},
        )

    def collect_monitor_metrics():
        monitor_df = JOBS["stream_run_monitor"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_values(monitor_df, "attempts", "failed", "last_records")

    for _ in range(2):
        with pytest.raises(ZeroDivisionError):
            begin_run().attempt("extract_bronze", lambda: 1 / 0)
    # Simulate the second process being killed before it could record its failure.
    next(tmp_path.glob("journal/000002/*-end.json")).unlink()
    assert collect_monitor_metrics() == [(1, 1, None)]
    begin_run().attempt("extract_bronze", lambda: Outcome(7))
    assert collect_monitor_metrics() == [(3, 2, 7)]
