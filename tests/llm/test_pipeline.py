"""End-to-end tests of the five pipeline stages on a corpus that exercises each one."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import collect_sorted_values
from tests.llm.corpora import (
    SCHEMA,
    make_document_table,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


def write_corpus(corpus_dir, rows, labels, benchmark_items):
    tables = {
        "documents": make_document_table(rows),
        "labels": pa.Table.from_pylist(
            labels, pa.schema({"doc_id": "int64", "quality": "int32"})
        ),
        "benchmark": pa.Table.from_pylist(
            benchmark_items, pa.schema({"item_id": "int64", "text": "string"})
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [
        (doc_id, f"{generate_text(doc_id)}\nAll rights reserved")
        for doc_id in range(100)
    ]
    # The low-quality documents are synthetic.
    low_quality = [
        (doc_id, generate_text(doc_id).upper().replace(" ", "!! "))
        for doc_id in range(100, 150)
    ]
    duplicates = [(200, generate_text(1)), (201, generate_text(2) + " w1")]
    contaminated = [(300, f"{generate_text(300)} {generate_text('item', 12)}")]
    edge_cases = edge_case_rows()[5:11]
    labels = [{"doc_id": doc_id, "quality": int(doc_id < 100)} for doc_id in range(150)]
    benchmark_items = [{"item_id": 1, "text": generate_text("item", 30)}]
    corpus_dir = write_corpus(
        tmp_path,
        clean + low_quality + duplicates + contaminated + edge_cases,
        labels,
        benchmark_items,
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))

    def read_stage_output(stage):
        docs_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert docs_df.columns == SCHEMA.names
        return sorted(collect_sorted_values(docs_df, "doc_id", "text"), key=str)

    stripped = [(doc_id, generate_text(doc_id)) for doc_id in range(100)]
    unique_edge_cases = list(set(edge_cases))
    assert read_stage_output("quality") == sorted(
        clean + duplicates + contaminated + edge_cases, key=str
    )
    assert read_stage_output("line_dedup") == sorted(
        stripped + duplicates + contaminated + edge_cases, key=str
    )
    assert read_stage_output("near_dedup") == sorted(
        stripped + contaminated + unique_edge_cases, key=str
    )
    assert read_stage_output("decontamination") == sorted(
        stripped + unique_edge_cases, key=str
    )
    assert collect_sorted_values(packed_df, "doc_id") == [
        None,
        None,
        *range(100),
        905,
        906,
        906,
    ]


def test_all_stages_handle_edge_cases_and_column_name_collisions(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [], [], [])
    docs_df = make_documents_df(spark, edge_case_rows())
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == make_documents_df(spark, []).dtypes
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert docs_df.filter("piece = 0").count() == len(set(edge_case_rows()))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
