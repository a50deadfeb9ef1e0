"""Remove lines shared by many documents, such as menus, notices and other boilerplate.

Counting shuffles only line hashes and positions. Each text is shuffled once, to join it with
the positions to drop. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.llm.corpus import (
    WHITE_SPACE,
    ascii_lower,
    document_key,
    select_keyed_texts,
)
from firmroll.session import get_shuffle_partitions
from firmroll.sources.storage import materialize

MIN_DOCUMENTS = 10


def dedup_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop all occurrences of lines that appear in at least ``min_documents`` documents.

    Texts are split on line feeds. Lines are compared after ASCII whitespace trimming and ASCII
    lowercasing; blank lines are always kept. Returns one row per input row with ``document`` (the
    input row as a struct), ``n_lines``, ``n_dropped`` and ``kept_text`` (the remaining lines,
    unmodified).

    Null or empty text counts as one empty line. A line is counted at most once per document, and
    duplicate rows count as one document. Rows with a null id are distinguished by their text.
    Input column names cannot collide with output columns. Empty input yields no rows.
    """
    boilerplate_positions = _find_boilerplate_positions(docs, min_documents)
    keyed_docs = docs.select(
        F.struct("*").alias("document"), document_key(docs).alias("key")
    )
    split_docs = keyed_docs.join(boilerplate_positions, "key", "left").select(
        "document",
        _split_lines(F.coalesce("document.text", F.lit(""))).alias("lines"),
        F.coalesce("positions", F.array().cast("array<int>")).alias("positions"),
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "positions"
    )
    return split_docs.select(
        "document",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("positions").cast("long").alias("n_dropped"),
        F.array_join(
            F.transform(kept_positions, lambda pos: F.get("lines", pos)), "\n"
        ).alias("kept_text"),
    )


def strip_boilerplate(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove boilerplate lines from ``docs`` using ``dedup_lines``, keeping the input columns.

    Documents containing only boilerplate are dropped. Documents with none are unchanged, even if
    their text is null or empty. For the rest, ``n_chars`` is recomputed if the column exists.
    """
    is_modified = F.col("n_dropped") > 0
    text = F.col("kept_text")
    cleaned_doc = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        cleaned_doc = cleaned_doc.withField("n_chars", length)
    has_words = F.btrim(text, F.lit(WHITE_SPACE)) != ""
    # A filter would be pushed below the projection and split the text again for each line.
    output_rows = F.when(~is_modified, F.array("document")).when(
        has_words, F.array(cleaned_doc)
    )
    return dedup_lines(docs, min_documents).select(F.inline(output_rows))


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _find_boilerplate_positions(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return ``key`` and line ``positions`` for each document that contains boilerplate.

    To avoid hot keys, line hashes are salted by document and counted per salt. Only these partial
    counts are combined in a single task, and the result is joined back on hash and salt.
    """
    exploded = select_keyed_texts(docs).select(
        "key", F.posexplode(_split_lines("text")).alias("at", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    hashed = exploded.filter(trimmed != "").select(
        "key", "at", F.unhex(F.md5(ascii_lower(trimmed))).alias("hash")
    )
    salt = F.pmod(F.xxhash64("key"), F.lit(get_shuffle_partitions(docs.sparkSession)))
    lines = (
        materialize(hashed, "lines")
        .withColumn("lane", salt)
        .repartition("hash", "lane")
    )

    partial_counts = lines.groupBy("hash", "lane").agg(
        F.count_distinct("key").alias("documents")
    )
    total_counts = partial_counts.withColumn(
        "documents", F.sum("documents").over(Window.partitionBy("hash"))
    )
    frequent_hashes = total_counts.filter(F.col("documents") >= min_documents)
    boilerplate_lines = lines.join(frequent_hashes, ["hash", "lane"], "left_semi")
    return boilerplate_lines.groupBy("key").agg(F.collect_set("at").alias("positions"))
