"""Tests for document quality scoring."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from firmroll.llm import queries
from firmroll.llm.network import fit_network
from firmroll.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from firmroll.llm.random_indexing import learn_word_vectors
from tests.compare import collect_rows, collect_sorted_values
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    query_sample_tables,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def log_loss(probabilities, labels):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_classifies_held_out_documents_accurately(spark, large_tables):
    labels_by_id = dict(
        collect_sorted_values(
            query_sample_tables(large_tables, "FROM labels"), "doc_id", "quality"
        )
    )
    rows = collect_rows(queries.quality_scores(spark, large_tables))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.3) and 0 <= row["score"] <= 1
        for row in rows
    )

    held_out = [
        row for row in rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    labels = np.array([labels_by_id[row["doc_id"]] for row in held_out])
    scores = np.array([row["score"] for row in held_out])
    assert np.mean((scores >= 0.3) == labels) >= 0.93 > labels.mean()
    assert log_loss(scores, labels) < 0.55 * log_loss(labels.mean(), labels)
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_scores_edge_cases_and_excludes_held_out_labels_from_training(spark):
    # Every other document is synthetic low-quality text.
    rows = [
        (n, generate_text(n).replace(" ", " " if n % 2 else "$$$ ")) for n in range(200)
    ]
    docs_df = make_documents_df(spark, rows + edge_case_rows())
    labels = [(n, n % 2) for n in range(200)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (3, 7),
        (5000, 0),
        (905, 1),
        (905, 1),
        (906, 1),
    ]
    flipped_labels = [(n, label ^ (crc32(b"%d" % n) % 5 == 0)) for n, label in labels]
    model = fit_quality_model(docs_df, make_labels_df(spark, labels + edge_case_labels))
    flipped_model = fit_quality_model(
        docs_df.repartition(2), make_labels_df(spark, flipped_labels + edge_case_labels)
    )

    texts = pa.array([text for _, text in rows])
    assert model.scores(texts).tolist() == flipped_model.scores(texts).tolist()
    scored_df = score_quality(docs_df, model).select("document.doc_id", "score")
    scores = collect_sorted_values(scored_df, "doc_id", "score")
    assert len(scores) == len(rows + edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == pytest.approx(dict(scores)[901])
    filtered_df = filter_by_quality_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(filtered_df.filter("doc_id < 200"), "doc_id") == list(
        range(1, 200, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "word"), (2, "two words")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, []))
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(rows)


def test_words_in_same_context_have_similar_vectors(spark):
    sentences = ["the cat sleeps", "the dog sleeps", "we buy bread"] * 50
    vectors = learn_word_vectors(make_documents_df(spark, list(enumerate(sentences))))
    cat, dog, buy = vectors.pool(pa.array(["cat", "dog", "buy"]))[:, :32]
    assert cat @ dog > 0.99 and abs(cat @ buy) < 0.6


def test_pooling_does_not_truncate_long_text(spark):
    vectors = learn_word_vectors(make_documents_df(spark, []))
    text = "word " * 20_000
    clean_vector, noisy_vector = vectors.pool(
        pa.array([text * 2, text + "#### " * 20_000])
    )
    assert np.abs(clean_vector - noisy_vector).max() > 0.1


def test_temperature_scaling_calibrates_overconfident_network():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 2))
    clean_labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    noisy_labels = clean_labels ^ (rng.random(6000) < 0.2)
    network = fit_network(features[:2000], clean_labels[:2000])
    calibrated = network.calibrated(features[2000:4000], noisy_labels[2000:4000])
    raw_probs, calibrated_probs = (
        model.probabilities(features[4000:]) for model in (network, calibrated)
    )
    assert np.mean((raw_probs > 0.5) == clean_labels[4000:]) > 0.95
    assert calibrated.temperature > 1.5
    assert log_loss(calibrated_probs, noisy_labels[4000:]) < 0.9 * log_loss(
        raw_probs, noisy_labels[4000:]
    )
