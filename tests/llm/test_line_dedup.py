"""Tests for line-level deduplication across documents."""

from collections import Counter

from firmroll.llm import plain_sql, queries
from firmroll.llm.line_dedup import dedup_lines, strip_boilerplate
from tests.compare import assert_same_rows, collect_sorted_values
from tests.llm.corpora import (
    make_documents_df,
    lower,
    edge_case_rows,
    query_sample_tables,
)


def brute_force_line_dedup(rows, threshold):
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_frequencies = Counter(
        k
        for _, text in set(rows)
        for k in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if not normalize(line) or doc_frequencies[normalize(line)] < threshold
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(kept_lines)}
        yield {"doc_id": doc_id, **counts, "kept_text": "\n".join(kept_lines)}


def test_matches_reference_sql(spark, corpus_tables):
    expected = query_sample_tables(corpus_tables, plain_sql.DEDUPLICATED_LINES)
    assert sum(row["n_dropped"] for row in expected) > 100
    assert_same_rows(queries.deduplicated_lines(spark, corpus_tables), expected)


def test_matches_brute_force_on_edge_cases_and_at_threshold(spark):
    rows = edge_case_rows() + [
        (1, "Menu\ntwice\n\nÉ\nown 1\n"),
        (2, " MENU\r\ntwice\ntwice\n\né"),
        (None, "\x0bmenu\x0c\n \né\n menu"),
        (4, "menu\nown 4\n" * 40_000),
        *[(5, "only in repeats")] * 5,
    ]
    deduped_df = dedup_lines(make_documents_df(spark, rows), 3)
    actual_df = deduped_df.select(
        "document.doc_id", "n_lines", "n_dropped", "kept_text"
    )
    assert_same_rows(actual_df, brute_force_line_dedup(rows, 3))


def test_strip_boilerplate_preserves_schema_and_drops_only_emptied_documents(spark):
    docs_df = make_documents_df(
        spark, [(1, "ad\nkept"), (2, "AD\n"), (3, None), (4, " "), (4, " ")]
    )
    stripped_df = strip_boilerplate(docs_df, 2)
    assert stripped_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(stripped_df, "doc_id", "text", "n_chars", "key") == [
        (1, "kept", 4, "mine"),
        (3, None, None, "mine"),
        *[(4, " ", 1, "mine")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_cartesian_products(spark, small_tables, capsys):
    queries.deduplicated_lines(spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian"))
