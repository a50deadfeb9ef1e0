"""Detect benchmark passages in training documents to prevent test set leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.llm.corpus import exclude_documents
from firmroll.llm.phrase_index import (
    build_index,
    document_lengths,
    find_phrases,
    extract_terms,
)
from firmroll.operators.skew import lookup_join
from firmroll.sources.storage import materialize

WINDOW_WORDS = 10
SLACK = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int = SLACK,
) -> DataFrame:
    """Find where each document matches ``window`` consecutive words of a ``benchmark`` item.

    Items have ``item_id`` and ``text``; an item shorter than ``window`` forms a single window.
    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact
    matches), ``spans`` (their ranges, as zero-based ``first`` and ``last`` word positions) and the
    sorted ``item_ids``. ``n_near`` and ``near_item_ids`` also include matches with up to ``slack``
    intervening words.

    Null or empty text has no words, in both documents and items. Items with a null id count
    toward matched words but are not listed, and duplicate items are listed once. Duplicate rows
    get the same result; rows with a null or shared id are each evaluated on their own text. Other
    columns are ignored. An empty benchmark matches nothing, and empty ``docs`` yields no rows.
    """
    postings, windows = _build_index_and_windows(docs, benchmark, window)
    matches = find_phrases(postings, windows.select("phrase", "terms"), slack)
    item_matches = lookup_join(matches, windows.select("phrase", "items"), ["phrase"])
    positions = F.sequence("first", "last")
    is_exact = F.col("exact")
    doc_matches = item_matches.groupBy("key").agg(
        _collect_sorted_union(F.when(is_exact, positions)).alias("hit"),
        _collect_sorted_union(F.when(is_exact, F.col("items"))).alias("item_ids"),
        F.size(_collect_sorted_union(positions)).alias("n_near"),
        _collect_sorted_union(F.col("items")).alias("near_item_ids"),
    )
    doc_stats = document_lengths(postings).join(doc_matches, "key", "left")
    hit_positions = F.coalesce("hit", F.array())
    return doc_stats.select(
        "key.doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        _consecutive_ranges(hit_positions).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.coalesce("near_item_ids", F.array()).alias("near_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Drop documents that match a benchmark window. See ``find_contamination`` for edge cases."""
    postings, windows = _build_index_and_windows(docs, benchmark, window)
    matches = find_phrases(postings, windows.select("phrase", "terms"), slack)
    return exclude_documents(docs, matches.select("key").distinct())


def _build_index_and_windows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return postings for the benchmark's terms, and its distinct windows with their ``items``."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select("item_id", extract_terms(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    window_terms = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window))
    )
    item_windows = items.filter(F.size("words") > 0).select(
        "item_id", window_terms.alias("terms")
    )
    distinct = item_windows.groupBy("terms").agg(
        F.collect_set("item_id").alias("items")
    )
    # Materialize the generated ids before use so that a task retry cannot change them.
    windows = materialize(
        distinct.withColumn("phrase", F.monotonically_increasing_id()), "windows"
    )
    return build_index(docs, windows.select(F.explode("terms").alias("term"))), windows


def _collect_sorted_union(arrays: Column) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _consecutive_ranges(positions: Column) -> Column:
    """Return the ``first`` and ``last`` of each run of consecutive integers in a sorted array."""
    starts = F.array_except(positions, F.transform(positions, lambda pos: pos + 1))
    ends = F.array_except(positions, F.transform(positions, lambda pos: pos - 1))
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )
