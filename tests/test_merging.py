"""Test atomic multi-table snapshots and upserts into the gold layer."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from firmroll.plans.inputs import raw_rows, read_updates
from firmroll.plans.merged_gold import MergedGold
from firmroll.plans.updates import merge_updates_into_gold
from firmroll.schema import REPORT_DAY
from firmroll.sources import snapshots
from firmroll.sources.snapshots import Snapshot
from tests.compare import assert_matches_sql, collect_sorted_values
from tests.tables import add_table_file, create_input_df, record, update, write_tables


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.replace("numbers", spark.range(2))
    snapshot.commit()
    snapshot.replace(
        "numbers", snapshot.read("numbers").select((F.col("id") + 5).alias("id"))
    )

    before_commit = Snapshot(spark, str(tmp_path))
    snapshot.commit()
    after_commit = Snapshot(spark, str(tmp_path))
    assert collect_sorted_values(before_commit.read("numbers"), "id") == [0, 1]
    assert collect_sorted_values(after_commit.read("numbers"), "id") == [5, 6]
    assert collect_sorted_values(
        spark.read.parquet(*after_commit.unused_folders()), "id"
    ) == [0, 1]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Snapshot(spark, str(tmp_path))
    second_writer = Snapshot(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MOST_FOLDERS", 4)
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.declare("numbers", "id bigint")
    for i in range(7):
        snapshot.append("numbers", spark.range(i, i + 1, numPartitions=1))
    assert collect_sorted_values(snapshot.read("numbers"), "id") == list(range(7))
    assert snapshot.row_count("numbers") == 7
    assert len(snapshot.read("numbers").inputFiles()) <= 4


def test_merge_is_idempotent_and_independent_of_batching(spark, odd_tables, tmp_path):
    gold = MergedGold(Snapshot(spark, str(tmp_path)), REPORT_DAY)
    gold.load(raw_rows(spark, odd_tables))
    updates_df = read_updates(spark, odd_tables)
    gold.merge(updates_df.filter("update_id % 2 = 0"))
    gold.fold()
    gold.merge(updates_df.filter("month(extracted_at) > 7"))
    gold.merge(updates_df)
    assert_matches_sql(gold.read(), "merge_updates_into_gold", odd_tables)
    assert gold.merge(updates_df).isEmpty()


def test_small_merge_does_not_rewrite_base_files(spark, tmp_path):
    gold = MergedGold(Snapshot(spark, str(tmp_path)), REPORT_DAY)
    rows = [*map(record, range(30)), record(8, cnpj_dv=None)]
    base_files = set(
        gold.load(create_input_df(spark, "establishments", rows)).inputFiles()
    )
    for update_id in (70, 71):
        gold.merge(
            create_input_df(
                spark, "establishment_updates", [update(update_id, 1, company=8)]
            )
        )
        assert base_files < set(gold.read().inputFiles())
        assert collect_sorted_values(gold.read(), "update_id") == [None] * 30 + [
            update_id
        ]


def test_merge_job_compacts_output_and_reloads_on_new_extract(
    spark, setting, capsys, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    tables_dir = write_tables(tmp_path / "in", establishments=[*map(record, range(19))])
    merge_updates_into_gold(spark, tables_dir, str(tmp_path / "out"))
    add_table_file(tables_dir, "establishment_updates", [update(70, 1, company=8)])
    merged_df = merge_updates_into_gold(
        spark, tables_dir, str(tmp_path / "out"), date(2032, 6, 1)
    )
    merged_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted_values(merged_df, "update_id", "idade_em_anos") == [
        (None, 20)
    ] * 18 + [(70, 20)]
    rerun_df = merge_updates_into_gold(spark, tables_dir, str(tmp_path / "out"))
    assert set(rerun_df.inputFiles()) == set(merged_df.inputFiles())

    new_extract_dir = write_tables(
        tmp_path / "later", establishments=[record(30), record(31)]
    )
    reloaded_df = merge_updates_into_gold(spark, new_extract_dir, str(tmp_path / "out"))
    assert collect_sorted_values(reloaded_df, "cnpj_basico") == ["00000030", "00000031"]


def test_writer_deletes_only_its_own_expired_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(snapshots, "KEPT_COMMITS", 2)
    for commit_count in (1, 6):
        snapshot = Snapshot(spark, str(tmp_path))
        for i in range(commit_count):
            snapshot.replace("numbers", spark.range(i + 1, numPartitions=1))
            snapshot.commit()
    assert sorted(int(path.name[:12]) for path in tmp_path.glob("numbers/*")) == [
        1,
        6,
        7,
    ]
    assert Snapshot(spark, str(tmp_path)).read("numbers").count() == 6


def test_uncommitted_merge_leaves_previous_gold_readable(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    gold = MergedGold(snapshot, REPORT_DAY)
    gold.load(create_input_df(spark, "establishments", [record()]))
    snapshot.commit()
    gold.merge(create_input_df(spark, "establishment_updates", [update(1, 1, uf="RJ")]))
    assert collect_sorted_values(gold.read(), "uf") == ["RJ"]
    assert collect_sorted_values(
        MergedGold(Snapshot(spark, str(tmp_path)), REPORT_DAY).read(), "uf"
    ) == ["SP"]
