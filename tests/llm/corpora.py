"""Small synthetic corpora for tests."""

import re
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "hash",
    "shard",
    "score",
    "n_tokens",
    "cluster",
    "word",
    "row",
    "a.b",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=60):
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def edge_case_rows():
    """Return (doc_id, text) pairs with nulls, duplicate rows and IDs, blanks and very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "Ünï İ x y \x1c\x85 \U0001f600 a\x00b"),
        (904, generate_text("long", 30_000) + " " + "z" * 50_000),
        (905, generate_text("repeated")),
        (905, generate_text("repeated")),
        (906, generate_text("one text")),
        (906, generate_text("another text")),
        (None, generate_text("no id")),
        (None, generate_text("no id either")),
        (None, None),
    ]


def make_document_table(rows):
    """Build an Arrow documents table from (doc_id, text) pairs; every third ID has no source."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": f"src{doc_id % 5}" if doc_id and doc_id % 3 else None,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs and add all conflicting columns."""
    df = spark.createDataFrame(make_document_table(rows)).coalesce(3)
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})


def query_sample_tables(tables_dir, sql):
    """Run a DuckDB query against the sample text and embedding tables and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels", "embeddings"):
            connection.read_parquet(
                str(Path(tables_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist()
