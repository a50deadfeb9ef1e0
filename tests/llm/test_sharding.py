"""Tests for corpus sharding."""

from collections import Counter

from firmroll.llm import queries
from firmroll.llm.sharding import build_directory, write_shards
from firmroll.operators.skew import BROADCAST_ROWS_CONF
from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    query_sample_tables,
)


def assert_only_oversized_buckets_were_split(directory, limit):
    for shard in directory:
        name = shard["shard"]
        assert (
            len(name) == shard["depth"] + 1
            and int(f"0{name[1:]}", 2) == shard["prefix"]
        )
        assert [other for other in directory if other["shard"].startswith(name)] == [
            shard
        ]
        parent_bytes = sum(
            other["bytes"]
            for other in directory
            if other["shard"].startswith(name[:-1])
        )
        assert name == "b" or parent_bytes > limit


def test_sharding_preserves_rows_and_respects_size_limit(spark, tmp_path):
    rows = edge_case_rows() + [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(150)
    ]
    rows += [(7, generate_text(f"one id {i}", 30)) for i in range(60)]
    docs_df = make_documents_df(spark, rows)
    shards = write_shards(docs_df, str(tmp_path), limit=4000)
    directory = collect_rows(shards.directory)
    written_rows = collect_rows(shards.rows)

    assert sorted(map(str, (row["document"] for row in written_rows))) == sorted(
        map(str, collect_rows(docs_df))
    )
    bytes_by_shard = Counter()
    for row in written_rows:
        bytes_by_shard[row["shard"]] += (
            len((row["document"]["text"] or "").encode()) + 8
        )
    assert bytes_by_shard == {shard["shard"]: shard["bytes"] for shard in directory}
    oversized_shards = [shard for shard in directory if shard["bytes"] > 4000]
    assert collect_sorted_values(oversized_shards, "documents", "oversized") == [
        (1, True)
    ]
    assert_only_oversized_buckets_were_split(directory, 4000)
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(directory)


def test_corpus_growth_splits_only_oversized_shards(spark):
    rows = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(3000)]
    before = collect_rows(
        build_directory(make_documents_df(spark, rows[:2900]), limit=250)
    )
    after = collect_rows(build_directory(make_documents_df(spark, rows), limit=250))
    assert max(shard["depth"] for shard in after) > 10
    assert all(shard["bytes"] <= 250 for shard in after)
    assert sum(shard["documents"] for shard in after) == 3000
    assert_only_oversized_buckets_were_split(after, 250)
    assert sum(shard not in after for shard in before) <= 100


def test_shuffle_and_broadcast_joins_assign_same_shards(spark, setting, tmp_path):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id)) for doc_id in range(80)]
    )
    broadcast_df = write_shards(docs_df, str(tmp_path / "one"), 5000).rows.select(
        "shard", "document.doc_id"
    )
    setting(BROADCAST_ROWS_CONF, -1)
    shuffled_df = write_shards(docs_df, str(tmp_path / "two"), 5000).rows.select(
        "shard", "document.doc_id"
    )
    assert sorted(shuffled_df.collect()) == sorted(broadcast_df.collect())


def test_shard_report_lists_every_document(spark, small_tables):
    expected = query_sample_tables(
        small_tables, "SELECT doc_id, strlen(text) + 8 AS n_bytes FROM documents"
    )
    actual_df = queries.document_shards(spark, small_tables)
    assert collect_sorted_values(
        actual_df, "doc_id", "n_bytes"
    ) == collect_sorted_values(expected, "doc_id", "n_bytes")


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_shards(make_documents_df(spark, []), str(tmp_path))
    assert shards.directory.collect() == shards.rows.collect() == []
