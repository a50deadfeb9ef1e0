"""Tests for near-duplicate clustering."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from firmroll.llm import near_dedup, plain_sql, queries
from firmroll.llm.bottom_k import Similarity
from firmroll.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from firmroll.operators.skew import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from tests.compare import assert_same_rows, collect_sorted_values
from tests.llm.corpora import (
    make_documents_df,
    lower,
    edge_case_rows,
    generate_text,
    query_sample_tables,
    words_of,
)


def shingles(text, shingle_size):
    words = words_of(lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def brute_force_clusters(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    cluster_by_doc = [{doc_id} for doc_id in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = cluster_by_doc[a] | cluster_by_doc[b]
            for member in merged:
                cluster_by_doc[member] = merged
    return [
        (doc_id, len(shingle_sets[doc_id]), min(cluster))
        for doc_id, cluster in enumerate(cluster_by_doc)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_matches_reference_sql(spark, corpus_tables):
    expected = query_sample_tables(corpus_tables, plain_sql.NEAR_DUPLICATE_GROUPS)
    assert sum(not row["kept"] for row in expected) > 50
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_tables), expected)


def test_matches_brute_force_when_clusters_span_many_blocks(spark, setting):
    setting(HOT_KEY_ROWS_CONF, 30)
    setting(BROADCAST_ROWS_CONF, -1)
    rng = Random(0)
    chain_words = generate_text("chain", 500).split()
    passage = generate_text("passage", 70)
    texts = [
        apply_random_edits(generate_text("base", 120), rng.randrange(7), rng)
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 9)]
    texts += [
        f"{generate_text(seed, rng.randrange(30))} {passage}" for seed in range(120)
    ]
    texts += [
        "Short  ONE",
        "short\none",
        "short one two",
        "É",
        "é",
        "",
        "",
        None,
        *["copy"] * 60,
    ]
    rng.shuffle(texts)
    clusters_df = find_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))),
        Similarity(4),
        block_documents=6,
    )
    assert collect_sorted_values(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts, 4)


def test_skips_redundant_comparisons_within_large_cluster(spark, monkeypatch):
    original_open_block_pairs = near_dedup._open_block_pairs
    pair_counts = []

    def spy_open_block_pairs(blocks_df):
        pair_counts.append((pairs_df := original_open_block_pairs(blocks_df)).count())
        return pairs_df

    monkeypatch.setattr(near_dedup, "_open_block_pairs", spy_open_block_pairs)
    rows = [
        (doc_id, f"{generate_text('base', 100)} own{doc_id}") for doc_id in range(3000)
    ]
    rows += [
        (3000 + n, f"{generate_text(n, 25)} {generate_text('passage', 70)}")
        for n in range(1000)
    ]
    clusters_df = find_near_duplicates(
        make_documents_df(spark, rows), block_documents=100
    )
    assert collect_sorted_values(clusters_df, "component_id") == [0] * 3000 + list(
        range(3000, 4000)
    )
    assert pair_counts == [0]


@pytest.mark.parametrize("size", [5, 80, 500, 5000])
def test_similarity_threshold_is_exact_across_document_lengths(size):
    for seed in range(20):
        words = [f"{seed}x{i}" for i in range(size + 4)]
        for num_dropped, expected_edges in ((size // 5, [[0, 1]]), (size // 5 + 1, [])):
            texts = pa.array([" ".join(words), " ".join(words[num_dropped:])])
            assert Similarity().links(texts, np.arange(2)).tolist() == expected_edges


def test_keeps_one_row_per_cluster_on_edge_cases(spark):
    rows = edge_case_rows() + [
        (7, generate_text("no id") + " more"),
        (950, edge_case_rows()[4][1].upper()),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    expected = set(rows) - {(None, generate_text("no id")), rows[-1]}
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(
        collect_sorted_values(deduped_df, "doc_id", "text"), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
