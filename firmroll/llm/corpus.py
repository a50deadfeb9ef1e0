"""Helpers for reading, keying and filtering the documents of a corpus."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators import sieve
from firmroll.sources.layout import repartition_for_parallelism
from firmroll.sources.storage import materialize
from firmroll.sources.tables import read_table

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Texts are long, so even this few rows justify the overhead of a task.
_MIN_TEXTS_PER_TASK = 500


def read_texts(
    spark: SparkSession, tables_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table of texts, repartitioning it if it has too few partitions to use all cores."""
    return repartition_for_parallelism(
        read_table(spark, tables_dir, table_name), task_rows=_MIN_TEXTS_PER_TASK
    )


def document_key(docs: DataFrame) -> Column:
    """Build the document join key: a non-null struct that matches even if ``doc_id`` is null."""
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text`` for each row, replacing null text with an empty string."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(document_key(docs).alias("key"), text.alias("text"))


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys``, using a Bloom filter to avoid shuffling most kept rows."""
    return sieve.bloom_anti_join(docs, document_key(docs), materialize(keys, "removed"))


def is_held_out(doc_id: Column, folds: int) -> Column:
    """Return whether a document is in the one holdout fold. Null ids are always held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``lower`` is many times faster than ``translate``, but would also change accented letters.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
