"""Tests comparing graph-based nearest neighbour search with brute force."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from firmroll.llm import neighbours, queries
from firmroll.llm.neighbours import find_nearest_neighbours
from firmroll.llm.nn_descent import build_graph
from tests.compare import collect_sorted_values
from tests.llm.corpora import query_sample_tables


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, "int64"),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "'mine' AS node", "0 AS vector"
    )


def brute_force_recall(result_df, vectors, query_vectors):
    """Validate the distances and ranking for each query, then return recall@10."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, score, vec_id in collect_sorted_values(
        result_df, "query_id", "rank", "score", "vec_id"
    ):
        neighbours_by_query[query_id].append((score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert neighbours_by_query.keys() == query_vectors.keys()
    for query_id, nearest in neighbours_by_query.items():
        distances = np.linalg.norm(
            vectors.astype(float) - query_vectors[query_id], axis=1
        )
        scores, neighbour_ids = zip(*nearest)
        assert nearest == sorted(nearest) and len(set(neighbour_ids) - {query_id}) == 10
        assert scores == pytest.approx(distances[list(neighbour_ids)], rel=1e-12)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        hits += len(set(expected_ids) & set(neighbour_ids))
    return hits / (10 * len(query_vectors))


def test_recall_on_sample_embeddings(spark, large_tables):
    rows = query_sample_tables(large_tables, "FROM embeddings ORDER BY vec_id")
    vectors = np.array([row["embedding"] for row in rows])
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, len(rows), 100)}
    result_df = queries.nearest_embeddings(spark, large_tables)
    assert brute_force_recall(result_df, vectors, query_vectors) >= 0.95


def test_recall_with_unindexed_queries_distant_clusters_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "VISITORS_PER_LANE", 15)
    rng = np.random.default_rng(0)
    centroids = 50 * rng.normal(size=(25, 8))
    points = (
        centroids[rng.integers(25, size=3040)] + rng.normal(size=(3040, 8))
    ).astype("f")
    vectors = points[:3000]
    vectors[::3] = vectors[0]
    query_vectors = {
        vec_id: points[vec_id] for vec_id in (0, 3, 2700, 1, *range(3000, 3040))
    }
    graph = build_graph(embeddings(spark, list(enumerate(vectors))), degree=8)
    result = find_nearest_neighbours(
        graph, embeddings(spark, list(query_vectors.items())), beam=40
    )
    recall = brute_force_recall(result.rows, vectors, query_vectors)
    assert graph.size == 2001 and graph.members.count() == 3000
    assert recall >= 0.9 and result.recall == pytest.approx(recall, abs=0.03)


def test_nn_descent_finds_most_true_neighbours(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 6)).astype("f")
    graph = build_graph(
        embeddings(spark, list(enumerate(vectors))), degree=12, iterations=3
    )
    node_by_vec_id, adjacency = dict(
        graph.members.select("vec_id", "node").collect()
    ), graph.nodes.drop("vector")
    adjacency = dict(adjacency.collect())
    nearest_ids = [
        np.argsort(np.linalg.norm(vectors - vector, axis=1))[1]
        for vector in vectors[:300]
    ]
    assert (
        np.mean(
            [
                node_by_vec_id[b] in adjacency[node_by_vec_id[a]]
                for a, b in enumerate(nearest_ids)
            ]
        )
        > 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [1, 1]),
        (4, [1, -1]),
        (4, [1, -1]),
        (9, [1, 0]),
        (6, [3e38, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, np.nan],
        [-np.inf, 1],
        [1, 2, 3],
    ]
    df = embeddings(
        spark,
        [*valid_rows, (None, [1, 0]), *((100, vector) for vector in invalid_vectors)],
    )
    result_df = find_nearest_neighbours(
        build_graph(df), df.filter("vec_id IN (0, 100)")
    ).rows
    assert collect_sorted_values(result_df, "rank", "query_id", "vec_id", "score") == [
        (1, 0, 9, 0),
        (2, 0, 4, 1),
        (3, 0, 5, 1),
        (4, 0, 6, pytest.approx(3e38)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_rows(spark, rows):
    df = embeddings(spark, rows)
    assert find_nearest_neighbours(build_graph(df), df).rows.collect() == []
