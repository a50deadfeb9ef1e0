"""Queries that run each operator on a full table with default parameters and return a summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.llm import (
    decontamination,
    line_dedup,
    lm_scoring,
    near_dedup,
    neighbours,
    nn_descent,
    packing,
    quality,
    sharding,
    token_counts,
)
from firmroll.llm.bottom_k import Similarity
from firmroll.llm.corpus import is_held_out, read_texts
from firmroll.llm.vocabulary import read_vocabulary
from firmroll.operators.skew import lookup_join
from firmroll.sources.storage import output_path
from firmroll.sources.tables import read_table


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return total and boilerplate line counts per document, with a hash of the retained text."""
    return line_dedup.dedup_lines(read_texts(spark, tables_dir)).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the item IDs."""
    contamination = decontamination.find_contamination(
        read_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    return token_counts.count_tokens(
        read_texts(spark, tables_dir), read_vocabulary(vocabulary)
    )


def language_model_scores(
    spark: SparkSession, tables_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Score each document with a self-attention model and a word unigram model."""
    return lm_scoring.score_documents(
        read_texts(spark, tables_dir), read_vocabulary(vocabulary)
    )


def packed_sequences(
    spark: SparkSession, tables_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a packed training sequence."""
    return packing.pack_documents(
        read_texts(spark, tables_dir), read_vocabulary(vocabulary)
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and pick one to keep per group."""
    docs = read_texts(spark, tables_dir)
    return near_dedup.find_near_duplicates(docs, Similarity(shingle_words=4)).drop(
        "key"
    )


def document_shards(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-bounded shards and read back each one's shard assignment."""
    shards = sharding.write_shards(
        read_table(spark, tables_dir, "documents"),
        output_path(spark, output_dir, "corpus"),
    )
    size = sharding.document_bytes(F.col("document.text"))
    docs = shards.rows.select("document.doc_id", size.alias("n_bytes"), "shard")
    totals = shards.directory.withColumnsRenamed(
        {"documents": "shard_documents", "bytes": "shard_bytes"}
    )
    return lookup_join(docs, totals, ["shard"]).select(
        "doc_id", "n_bytes", *totals.columns
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one with an ID divisible by 100."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return neighbours.find_nearest_neighbours(
        nn_descent.build_graph(embeddings), queries
    ).rows


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents that are not held out, then score them all."""
    docs = read_texts(spark, tables_dir).select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "document.doc_id",
        is_held_out(F.col("document.doc_id"), quality.FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )
