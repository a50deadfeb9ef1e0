"""Tests for record history and extract diffs, with hand-computed expected results."""

from datetime import date, datetime

from firmroll.plans import updates
from tests.compare import collect_sorted_values
from tests.tables import create_input_df, record, update, write_tables


def test_extract_diff_reports_only_added_removed_and_changed_records(spark, tmp_path):
    old_rows = [record(1), record(1), record(2), record(3), record(5, cnpj_dv=None)]
    new_rows = [record(1), record(2, fax=""), record(4)]
    tables_dir = write_tables(tmp_path, establishments=old_rows)
    create_input_df(spark, "establishments", new_rows).write.parquet(
        f"{tables_dir}/july.parquet"
    )
    diff_df = updates.compare_extracts(spark, tables_dir, "july")
    assert collect_sorted_values(diff_df, "cnpj_basico", "change", "fax") == [
        ("00000002", "changed", ""),
        ("00000002", "superseded", None),
        ("00000003", "removed", None),
        ("00000004", "added", None),
    ]


def test_history_merges_unchanged_statuses_and_keeps_zero_length_periods(
    spark, tmp_path
):
    versions = [(4, 5, "08"), (1, 1, "02"), (3, 5, None), (5, 9, "08"), (3, 5, None)]
    update_rows = [
        update(update_id, day, situacao_cadastral=status)
        for update_id, day, status in versions
    ]
    tables_dir = write_tables(
        tmp_path, establishments=[record()], establishment_updates=update_rows
    )
    history_df = updates.status_history(spark, tables_dir)
    changed_at = datetime(2025, 6, 6)
    assert collect_sorted_values(
        history_df, "period_no", "situacao_cadastral", "valid_from", "valid_to"
    ) == [
        (1, "02", None, changed_at),
        (2, None, changed_at, changed_at),
        (3, "08", changed_at, None),
    ]


def test_point_in_time_snapshot_cuts_off_at_end_of_day(spark, tmp_path):
    update_rows = [
        update(1, 9.999, uf="RJ"),
        update(2, 10, uf="MG"),
        update(3, 10, company=2),
    ]
    tables_dir = write_tables(
        tmp_path, establishments=[record()], establishment_updates=update_rows
    )
    gold_df = updates.gold_on_past_day(spark, tables_dir, day=date(2025, 6, 10))
    moves_df = updates.moves_between_states(spark, tables_dir)
    assert collect_sorted_values(gold_df, "uf") == ["RJ"]
    assert collect_sorted_values(moves_df, "old_value", "new_value") == [
        ("RJ", "MG"),
        ("SP", "RJ"),
    ]
