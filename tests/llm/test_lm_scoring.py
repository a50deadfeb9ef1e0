"""Tests for scoring documents with a language model."""

import tracemalloc
from collections import Counter
from math import log, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from firmroll.llm import queries
from firmroll.llm.attention import (
    STRIDE,
    WINDOW,
    AttentionModel,
    Trainer,
    backward,
    build_windows,
    forward,
)
from firmroll.llm.lm_scoring import score_documents
from firmroll.llm.subwords import SubwordEncoder
from firmroll.llm.words import split_words
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    lower,
    edge_case_rows,
    generate_text,
    query_sample_tables,
    words_of,
)

SIZE = 9


def brute_force_base_scores(rows):
    docs = [
        (
            doc_id,
            doc_id is None or crc32(b"%d" % doc_id) % 10 == 0,
            [*words_of(lower(text)), None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, held_out, tokens in docs:
        yield {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": round(smoothed_total - 0.1 * (len(counts) + 1)),
            "base_score": sum(
                log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }


def drop_model_columns(rows):
    return [
        {k: v for k, v in row.items() if k not in ("score", "n_subwords")}
        for row in rows
    ]


def generate_long_context_texts(seed, num_texts):
    """Generate texts like 2 0 2 0 2 0, where the token after a zero depends on earlier context."""
    sampled_tokens = np.random.default_rng(seed).integers(1, SIZE - 1, num_texts)
    return (
        np.concatenate([[token, 0] * 20 for token in sampled_tokens]),
        np.arange(num_texts + 1) * 40,
    )


@pytest.fixture(scope="module")
def trained():
    trainer = Trainer(AttentionModel(SIZE))
    trainer.learn(*generate_long_context_texts(0, 5000), rate=0.015, embed=True)
    return trainer.result()


def test_model_outperforms_unigram_baseline_on_sample_corpus(spark, corpus_tables):
    rows = collect_rows(queries.language_model_scores(spark, corpus_tables))
    docs = query_sample_tables(corpus_tables, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        drop_model_columns(rows),
        brute_force_base_scores([row.values() for row in docs]),
    )
    held_out_rows = [row for row in rows if row["held_out"]]
    ratio = sum(row["score"] for row in held_out_rows) / sum(
        row["base_score"] for row in held_out_rows
    )
    assert 0.8 < ratio < 1


@pytest.mark.parametrize("frequent_words", [0, 10**6])
def test_scores_edge_case_documents(spark, pieces, frequent_words):
    input_rows = edge_case_rows() + [
        (doc_id, generate_text(doc_id % 7).upper()) for doc_id in range(40)
    ]
    rows = collect_rows(
        score_documents(
            make_documents_df(spark, input_rows), pieces, frequent_words=frequent_words
        )
    )
    assert_same_rows(drop_model_columns(rows), brute_force_base_scores(input_rows))
    assert all(-12 * row["n_subwords"] < row["score"] < 0 for row in rows)
    empty_doc_scores = [row["score"] for row in rows if row["n_tokens"] == 1]
    assert empty_doc_scores == pytest.approx(empty_doc_scores[:1] * 4)


def test_subword_distribution_is_uniform_without_training_data(spark, pieces):
    (row,) = score_documents(
        make_documents_df(spark, [(None, "the cat")]), pieces
    ).collect()
    assert (row.n_subwords, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    )
    assert row.score == pytest.approx(-3 * log10(len(pieces) + 1), rel=1e-4)
    assert score_documents(make_documents_df(spark, []), pieces).collect() == []


def test_subword_encoding_round_trips(pieces):
    texts = [text or "" for _, text in edge_case_rows()] + ["<|endoftext|> x"]
    token_ids, offsets = SubwordEncoder(pieces).encode(split_words(pa.array(texts)))
    for text, (*subword_ids, eos_id) in zip(texts, np.split(token_ids, offsets[1:-1])):
        assert eos_id == len(pieces)
        assert b"".join(
            pieces[token_id] for token_id in subword_ids
        ).decode() == " ".join(["", *words_of(text)])


def test_precomputed_encodings_produce_same_token_ids(pieces):
    encoder = SubwordEncoder(pieces)
    words = split_words(pa.array([generate_text(1), "", generate_text(2)]))
    indices = pa.array([i if i % 3 else None for i in range(len(words.distinct))])
    precomputed = encoder.spell(words.distinct).take(indices)
    for expected, actual in zip(
        encoder.encode(words), encoder.encode(words, precomputed)
    ):
        assert actual.dtype == expected.dtype and actual.tolist() == expected.tolist()


def test_overlapping_windows_score_each_token_once():
    offsets = np.cumsum([0, 1, STRIDE, STRIDE + 1, 0, 5 * WINDOW])
    tokens = np.arange(offsets[-1])
    windows = build_windows(tokens, offsets, -1)
    assert windows.tokens[:, -STRIDE:][windows.scored].tolist() == tokens.tolist()
    doc_ids_per_window = [
        set(np.searchsorted(offsets, row[row >= 0], "right")) for row in windows.tokens
    ]
    assert all(len(doc_ids) == 1 for doc_ids in doc_ids_per_window)
    assert (
        windows.tokens[-2, STRIDE:] == windows.tokens[-1, : WINDOW + 1 - STRIDE]
    ).all()


def test_attention_learns_to_use_earlier_context(trained):
    scores = trained.token_scores(*generate_long_context_texts(1, 50)).reshape(50, 40)
    assert 10 ** scores[:, 2::2].mean() > 0.5 > 2 * 10 ** scores[:, 0].mean()


def test_probabilities_sum_to_one_and_are_causal(trained):
    tokens = np.random.default_rng(0).integers(SIZE, size=2 * WINDOW)
    for pos in range(len(tokens)):
        variants = np.tile(tokens, (SIZE, 1))
        variants[:, pos] = np.arange(SIZE)
        offsets = np.arange(SIZE + 1) * len(tokens)
        scores = trained.token_scores(variants.ravel(), offsets).reshape(SIZE, -1)
        assert np.sum(10.0 ** scores[:, pos]) == pytest.approx(1, abs=1e-4)
        assert np.allclose(scores[:, :pos], scores[0, :pos], atol=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.4, x.shape)
        for name, x in AttentionModel(SIZE).weights().items()
    }
    tokens = rng.integers(SIZE, size=(3, WINDOW + 1))
    output = forward(weights, tokens)
    output_grad = rng.normal(size=output.odds.shape)
    grads = {
        name: np.zeros_like(values)
        for name, values in weights.items()
        if name != "joint"
    }
    np.add.at(
        grads["embeddings"],
        tokens[:, :WINDOW].ravel(),
        backward(weights, output, output_grad, grads),
    )
    for name, grad in grads.items():
        perturbation = 1e-6 * rng.normal(size=grad.shape)
        perturbed_output = forward(
            weights | {name: weights[name] + perturbation}, tokens
        )
        finite_difference = np.sum(
            output_grad * np.log(perturbed_output.odds / output.odds)
        ) / log(2)
        assert finite_difference == pytest.approx(np.sum(grad * perturbation), rel=1e-3)


def test_training_step_accumulates_posterior_counts_and_gradient(trained):
    tokens, offsets = generate_long_context_texts(2, 16)
    trainer = Trainer(trained)
    windows = build_windows(tokens, offsets, SIZE - 1)
    counts = trainer.counts.table.astype(float)
    output = forward(trained.weights(), windows.tokens)
    targets = windows.tokens[:, -STRIDE:].ravel()
    score_mask = windows.scored.reshape(-1, 1)
    prior = output.odds / output.odds.sum(axis=1, keepdims=True)
    posterior = prior * (counts / counts.sum(axis=0))[targets]
    posterior *= score_mask / posterior.sum(axis=1, keepdims=True)
    grads = {name: np.zeros(grad.shape) for name, grad in trainer.slopes.items()}
    backward(trained.weights(), output, prior * score_mask - posterior, grads)
    flat_grad = np.concatenate([grad.ravel() for grad in grads.values()])

    trainer.learn(tokens, offsets, rate=0.01, embed=False)
    count_deltas = trainer.counts.table - counts
    expected = np.eye(SIZE)[targets].T @ posterior / len(tokens)
    assert trainer.optimizer.steps == 1
    assert count_deltas / count_deltas.sum() == pytest.approx(expected, abs=1e-4)
    assert trainer.optimizer.mean == pytest.approx(0.1 * flat_grad, abs=1e-4)


def test_training_step_has_bounded_peak_memory(trained):
    trainer = Trainer(AttentionModel(SIZE, trained.state, seen=10**8))
    tokens, offsets = generate_long_context_texts(3, 64)
    odds = forward(
        trainer.weights, build_windows(tokens, offsets, SIZE - 1).tokens
    ).odds
    tracemalloc.start()
    try:
        trainer.learn(tokens, offsets, rate=0.01, embed=False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert trainer.optimizer.steps == 1
    assert peak_bytes / odds.nbytes < 5.5


def test_reuses_precomputed_emissions(trained, monkeypatch):
    expected = trained.log10_probabilities(*generate_long_context_texts(4, 5))
    emissions = trained.emissions()
    monkeypatch.delattr(AttentionModel, "smoothed_counts")
    assert (
        trained.log10_probabilities(
            *generate_long_context_texts(4, 5), emissions
        ).tolist()
        == expected.tolist()
    )
