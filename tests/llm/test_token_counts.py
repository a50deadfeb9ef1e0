"""Tests for automaton-based WordPiece token counting."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from firmroll.llm import queries
from firmroll.llm.token_counts import PieceAutomaton, count_tokens
from firmroll.llm.vocabulary import read_vocabulary
from tests.compare import assert_same_rows, collect_sorted_values
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    query_sample_tables,
    words_of,
)


def count_greedy_tokens(word, pieces, max_piece_len):
    """Count a word's tokens by greedy longest match, or return 0 if it cannot be tokenized."""
    prefixed_word, offset, count = b" " + word, 0, 0
    while offset < len(prefixed_word):
        ends = range(min(offset + max_piece_len, len(prefixed_word)), offset, -1)
        offset, count = (
            next((end for end in ends if prefixed_word[offset:end] in pieces), None),
            count + 1,
        )
        if offset is None:
            return 0
    return count


def brute_force_token_counts(rows, pieces):
    vocab = set(pieces)
    max_piece_len = max(map(len, pieces))
    for doc_id, text in rows:
        counts = [
            count_greedy_tokens(word.encode(), vocab, max_piece_len)
            for word in words_of(text)
        ]
        totals = {
            "n_tokens": sum(counts) + counts.count(0),
            "n_unknown": counts.count(0),
        }
        yield {"doc_id": doc_id, "n_words": len(counts), **totals}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", " "]), st.text("ab", max_size=5)), max_size=25
    ),
    st.lists(st.text("ab", min_size=1, max_size=14), max_size=20),
)
def test_automaton_matches_greedy_tokenization(spellings, words):
    pieces = {"".join(parts).encode() for parts in spellings}
    automaton = PieceAutomaton(pieces)
    for word in map(str.encode, words):
        assert automaton.count(word) == count_greedy_tokens(word, pieces, 6)


def test_token_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocab = ["[UNK]", "a", "abcdx", "é", "##b", "##c", "##cdy", "##dz", "##é"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocab), encoding="utf-8")
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(vocab)}, unk_token="[UNK]"
    )
    words = ["abcdz", "abcz", "abcd", "abcdxé", "éb", "b", "abcdy"]
    pieces = read_vocabulary(str(tmp_path / "vocab.txt"))
    actual_df = count_tokens(make_documents_df(spark, list(enumerate(words))), pieces)
    expected = [[token.value for token in model.tokenize(word)] for word in words]
    assert collect_sorted_values(actual_df, "doc_id", "n_tokens", "n_unknown") == [
        (doc_id, len(tokens), tokens.count("[UNK]"))
        for doc_id, tokens in enumerate(expected)
    ]


def test_sample_document_counts_match_brute_force(spark, small_tables, pieces):
    rows = [
        row.values()
        for row in query_sample_tables(
            small_tables, "SELECT doc_id, text FROM documents"
        )
    ]
    assert_same_rows(
        queries.document_token_counts(spark, small_tables),
        brute_force_token_counts(rows, pieces),
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "only null", "empty"]
)
def test_edge_case_counts_match_brute_force(spark, pieces, rows):
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), pieces),
        brute_force_token_counts(rows, pieces),
    )


def test_partial_matches_of_long_piece_take_linear_time():
    automaton = PieceAutomaton([b" ", b"a", b"a" * 5000 + b"b"])
    start_time = time.process_time()
    assert automaton.count(b"a" * 300_000) == 300_001
    assert time.process_time() - start_time < 5


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        read_vocabulary("vocabulary.bin")
