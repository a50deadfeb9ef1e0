"""Tests for packing documents into sequences."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from firmroll.llm import queries
from firmroll.llm.packing import (
    SEQUENCE_LENGTH,
    MAX_PIECES_PER_SOURCE,
    pack_best_fit,
    pack_sequences,
    pack_documents,
)
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpora import make_documents_df, edge_case_rows

ITEM_SCHEMA = "doc_id bigint, source string, cluster bigint, n_tokens int"


def brute_force_packing(items, capacity, max_per_source):
    bins = []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_index)
            for bin_index, bin_items in enumerate(bins)
            if sum(item[0] for item in bin_items) + size <= capacity
            and (
                source is None
                or [item[1] for item in bin_items].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [item[2] for item in bin_items])
        ]
        negated_offset, bin_index = min(candidates, default=(0, len(bins)))
        bins += [[]] if bin_index == len(bins) else []
        bins[bin_index].append((size, source, cluster))
        yield bin_index, -negated_offset


def get_validated_sequences(rows, capacity, max_per_source):
    """Group pieces by sequence and validate offsets, capacity, and source and cluster limits."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for sequence_rows in sequences.values():
        *offsets, total_tokens = accumulate(
            (row["n_tokens"] for row in sequence_rows), initial=0
        )
        assert [row["offset"] for row in sequence_rows] == offsets
        assert {row["sequence_tokens"] for row in sequence_rows} == {
            total_tokens
        } and total_tokens <= capacity
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            counts = Counter(
                row[column] for row in sequence_rows if row[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return sequences


@pytest.mark.parametrize("per_source", [1, 2, 99])
def test_best_fit_matches_brute_force(per_source):
    rng = Random(per_source)
    items = [
        (
            rng.randint(1, 30),
            rng.choice([None, *"aaabcd"]),
            rng.choice([None, *range(9)]),
        )
        for _ in range(400)
    ]
    assert pack_best_fit(*zip(*items), 40, per_source) == list(
        brute_force_packing(items, 40, per_source)
    )


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = Random(0)
    items = [
        (
            doc_id,
            rng.choice(["hot", "hot", *"abcd"]),
            doc_id % 3 and doc_id,
            rng.randint(1, 250),
        )
        for doc_id in range(900)
    ]
    edge_cases = [
        (None, None, None, 7),
        (901, "a", 1, 0),
        (902, "a", 1, None),
        (903, "a", None, 100),
    ]
    items_df = spark.createDataFrame(items + edge_cases + items[:5], ITEM_SCHEMA)
    rows = collect_rows(pack_sequences(items_df, capacity=100, pool_pieces=300))
    get_validated_sequences(rows, 100, 1)

    token_counts = Counter(
        (row["doc_id"], row["token_start"] + pos)
        for row in rows
        for pos in range(row["n_tokens"])
    )
    assert token_counts == Counter(
        (item[0], pos) for item in items + edge_cases for pos in range(item[3] or 0)
    )
    assert max(Counter(row["sequence_id"] >> 32 for row in rows).values()) < 400
    assert_same_rows(
        pack_sequences(items_df.repartition(5), capacity=100, pool_pieces=300), rows
    )


def test_packing_efficiency_on_sample_corpus(spark, corpus_tables):
    rows = collect_rows(queries.packed_sequences(spark, corpus_tables))
    sequences = get_validated_sequences(rows, SEQUENCE_LENGTH, MAX_PIECES_PER_SOURCE)
    token_counts = collect_sorted_values(
        queries.document_token_counts(spark, corpus_tables), "n_tokens"
    )
    assert sum(row["n_tokens"] for row in rows) == sum(token_counts) + len(token_counts)
    assert sum(token_counts) >= 0.97 * SEQUENCE_LENGTH * len(sequences)


def test_packs_all_edge_case_documents_and_separates_duplicates(spark, pieces):
    input_rows = edge_case_rows() + [(3, "the same"), (6, "the same")]
    rows = collect_rows(pack_documents(make_documents_df(spark, input_rows), pieces))
    get_validated_sequences(rows, SEQUENCE_LENGTH, MAX_PIECES_PER_SOURCE)
    first_pieces = [row for row in rows if row["piece"] == 0]
    assert Counter(row["doc_id"] for row in first_pieces) == Counter(
        doc_id for doc_id, _ in set(input_rows)
    )
    assert len({row["sequence_id"] for row in rows if row["doc_id"] in (3, 6)}) == 2


def test_empty_input_returns_no_rows(spark, pieces):
    assert pack_documents(make_documents_df(spark, []), pieces).collect() == []
