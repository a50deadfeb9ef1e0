"""Tests for benchmark contamination detection using the positional index."""

import re
from itertools import groupby
from random import Random

import pytest

from firmroll.llm import phrase_index, plain_sql, queries
from firmroll.llm.decontamination import drop_contaminated, find_contamination
from firmroll.llm.phrase_index import build_index, find_phrases
from firmroll.operators.skew import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from firmroll.sources.storage import materialize
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpora import (
    make_documents_df,
    lower,
    edge_case_rows,
    generate_text,
    query_sample_tables,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_contamination(text, items, window_size):
    words = tokenize(text)
    hit_positions = set()
    near_positions = set()
    hit_item_ids = set()
    distinct_words = set(words)
    for item_id, item in items:
        item = tokenize(item)
        for window in (
            item[pos : pos + window_size]
            for pos in range(max(len(item) - window_size, 0) + 1)
        ):
            for start in (
                range(-1, len(words))
                if window and distinct_words.issuperset(window)
                else ()
            ):
                positions = [
                    next(
                        (
                            pos
                            for pos in (expected_pos, expected_pos + 1)
                            if words[max(pos, 0) : pos + 1] == [word]
                        ),
                        None,
                    )
                    for expected_pos, word in enumerate(window, start)
                ]
                exact_matches = [
                    pos == expected_pos
                    for expected_pos, pos in enumerate(positions, start)
                ]
                if None not in positions and any(exact_matches):
                    near_positions.update(range(min(positions), max(positions) + 1))
                if all(exact_matches):
                    hit_positions.update(positions)
                    hit_item_ids.add(item_id)
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(enumerate(sorted(hit_positions)), lambda x: x[1] - x[0])
    ]
    spans = [{"first": run[0], "last": run[-1]} for run in runs]
    return (
        len(words),
        len(hit_positions),
        len(near_positions),
        sorted(hit_item_ids - {None}),
        spans,
    )


def find_occurrences(words_by_position, phrase, slack):
    for start in range(-slack, len(words_by_position)):
        offsets_by_position = {
            pos: [
                offset
                for offset in range(slack + 1)
                if words_by_position.get(pos + offset) == word
            ]
            for pos, word in enumerate(phrase, start)
        }
        exact_matches = [0 in offsets for offsets in offsets_by_position.values()]
        if all(offsets_by_position.values()) and any(exact_matches):
            positions = [
                pos + offsets[0] for pos, offsets in offsets_by_position.items()
            ]
            yield min(positions), max(positions), all(exact_matches)


def test_matches_reference_sql(spark, corpus_tables):
    expected = query_sample_tables(corpus_tables, plain_sql.BENCHMARK_OVERLAP)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, corpus_tables).drop("n_near"), expected
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_matches_brute_force_on_edge_cases_and_small_vocabulary(
    spark, setting, may_broadcast
):
    if not may_broadcast:
        setting(BROADCAST_ROWS_CONF, -1)
        setting(HOT_KEY_ROWS_CONF, 50)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(0)

    def generate_random_text(num_words):
        return " ".join(rng.choices(["a", "B,", "c", "é", "É"], k=num_words))

    rows = edge_case_rows() + [
        (doc_id, generate_random_text(rng.randrange(60))) for doc_id in range(30)
    ]
    items = [
        (item_id, generate_random_text(item_id)) for item_id in (0, 2, 3, 4, 9, 10)
    ]
    items += [
        (20, None),
        (21, "..."),
        (None, "c c c"),
        (22, generate_text("no id")[:40]),
        (23, "z" * 50_000),
    ]
    items += [(24, generate_text("repeated", 5))] * 2 + [(25, "a a unseen a")]

    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window=4
    )
    columns = ("doc_id", "n_words", "n_hit", "n_near", "item_ids", "spans")
    actual = [tuple(row[name] for name in columns) for row in collect_rows(result_df)]
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    rows = [
        (1, "The quick fox."),
        (2, "the very quick, brown fox"),
        (3, "fox quick the"),
    ]
    build_index(make_documents_df(spark, rows), path=str(tmp_path / "index"))
    phrases_df = spark.createDataFrame(
        [(7, ["the", "quick", "fox"])], "phrase int, terms array<string>"
    )
    matches_df = find_phrases(
        spark.read.parquet(str(tmp_path / "index")), phrases_df, slack=2
    )
    assert collect_sorted_values(
        matches_df.select("key.doc_id", "*"), "doc_id", "first", "last", "exact"
    ) == [
        (1, 0, 2, True),
        (2, 0, 4, False),
    ]


@pytest.mark.parametrize("slack", [0, 1, 2])
def test_finds_each_occurrence_once_in_long_and_duplicate_documents(spark, slack):
    rng = Random(slack)
    words_by_doc = {
        doc_id: rng.choices("abc", [3, 2, 1], k=4000) for doc_id in (1, 2, None)
    }
    rows = [
        (doc_id, " ".join(words_by_doc[doc_id])) for doc_id in (1, 2, 2, 2, None, None)
    ]
    phrases = list(enumerate(map(list, ["c", "aa", "cac", "baaac", "caaab"])))
    matches_df = find_phrases(
        build_index(make_documents_df(spark, [*rows, (1, None), (3, "")])),
        spark.createDataFrame(phrases, "phrase int, terms array<string>"),
        slack,
    )
    expected = [
        {
            "doc_id": doc_id,
            "phrase": phrase_id,
            "first": first,
            "last": last,
            "exact": exact,
        }
        for doc_id, words in words_by_doc.items()
        for phrase_id, phrase in phrases
        for first, last, exact in find_occurrences(
            dict(enumerate(words)), phrase, slack
        )
    ]
    assert_same_rows(matches_df.select("key.doc_id", "*").drop("key"), expected)


def test_does_not_shuffle_per_word_phrase_matches(spark, monkeypatch, capsys, setting):
    def explain_and_materialize(df, purpose):
        df.explain("formatted")
        return materialize(df, purpose)

    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(phrase_index, "materialize", explain_and_materialize)
    rows = [(1, generate_text("item"))]
    find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, rows)
    ).explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    corpus_shuffle_columns = [
        set(re.findall(r"(\w+)#", line)) for line in shuffles if "key#" in line
    ]
    assert corpus_shuffle_columns
    assert not [
        columns
        for columns in corpus_shuffle_columns
        if {"phrase", "position"} <= columns
    ]


def test_contamination_requires_ten_word_overlap(spark):
    item_words = generate_text("item", 30).split()
    rows = [
        (1, f"x {' '.join(item_words[5:15]).upper()}!"),
        (2, " ".join(item_words[:9])),
        (None, None),
    ]
    docs_df = make_documents_df(spark, [*rows, (1, "clean text under the same id")])
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(clean_df, "doc_id", "text") == [
        rows[2],
        (1, "clean text under the same id"),
        rows[1],
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    benchmark_df = make_benchmark_df(spark, [(1, "a")])
    assert collect_sorted_values(
        find_contamination(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
