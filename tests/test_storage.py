"""Tests for intermediate result storage and concurrent Spark actions."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from firmroll.session import run_concurrently, apply_default_settings
from firmroll.sources import storage
from firmroll.sources.layout import repartition_for_parallelism


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "spark://master.example:7077"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("rows", "group_rows", "is_shuffled"),
    [(50_000, 50_000, True), (50_000, 5_000, False), (500, 500, False)],
)
def test_repartitions_only_when_row_groups_are_large(
    spark, tmp_path, monkeypatch, rows, group_rows, is_shuffled
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    path = tmp_path / "a + 100%.parquet"
    pq.write_table(pa.table({"id": range(rows)}), path, row_group_size=group_rows)
    df = spark.read.parquet(str(path))
    assert (repartition_for_parallelism(df) is not df) == is_shuffled
    assert repartition_for_parallelism(df).distinct().count() == rows


def test_marker_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "marker")
    storage.create_text(spark, path, "pronto, não?")
    with pytest.raises(FileExistsError):
        storage.create_text(spark, path, "again")
    assert storage.read_text(spark, path) == "pronto, não?"
    assert storage.list_names(spark, str(tmp_path)) == ["marker"]


def test_defaults_do_not_override_explicit_settings(spark):
    assert apply_default_settings(spark, {"spark.sql.shuffle.partitions": "3"}) == []
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(4).count())]
        )
    assert counts == [4]
