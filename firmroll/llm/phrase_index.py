"""A positional inverted index with phrase and proximity search.

The index is a stored table of postings: ``term``, the document's ``key`` and the word's
zero-based ``position``. Each task writes the postings for the documents it reads, so indexing
needs no shuffle and the posting lists of frequent terms are spread across all files. A search
shuffles only the posting lists of rare terms and the postings of the resulting candidate
documents. Phrases are joined after these shuffles, so postings are not shuffled once per phrase,
nor start positions once per word. Only Spark's built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.measures import count_rows
from firmroll.llm.corpus import ascii_lower, select_keyed_texts
from firmroll.operators.sieve import bloom_filter_candidates
from firmroll.operators.skew import lookup_join
from firmroll.session import get_shuffle_partitions
from firmroll.sources.storage import materialize, scratch_path

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# End-of-document sentinel, whose position is the document length. Real terms are never empty.
_END_TERM = ""

# Postings are joined in position blocks, sized as this multiple of the longest possible match.
# Larger blocks replicate fewer rows across boundaries but need more comparisons per row.
_OCCURRENCES_PER_BLOCK = 32


def extract_terms(text: Column) -> Column:
    """Tokenize text into runs of letters, digits and non-ASCII characters, lowercasing A to Z."""
    return F.array_remove(F.split(ascii_lower(text), _SEPARATORS), "")


def build_index(
    docs: DataFrame, vocabulary: DataFrame | None = None, path: str | None = None
) -> DataFrame:
    """Write the postings for each document's full text to a new ``path`` and read them back.

    If ``vocabulary`` (a DataFrame with ``term``) is given, only those terms are indexed, which is
    enough for phrases made of them. Without a path, the index lasts only as long as the session.
    """
    spark = docs.sparkSession
    terms = F.concat(extract_terms(F.col("text")), F.array(F.lit(_END_TERM)))
    # posexplode_outer skips the empty-array check, which would tokenize each text twice.
    postings = select_keyed_texts(docs).select(
        "key", F.posexplode_outer(terms).alias("position", "term")
    )
    if vocabulary is not None:
        indexed_terms = (
            vocabulary.select("term")
            .union(spark.range(1).select(F.lit(_END_TERM)))
            .distinct()
        )
        postings = lookup_join(postings, indexed_terms, ["term"], "left_semi")
    path = path or scratch_path(spark, "postings")
    postings.write.parquet(path)
    return spark.read.schema(postings.schema).parquet(path)


def document_lengths(postings: DataFrame) -> DataFrame:
    """Return ``key`` and ``n_words`` for each indexed row."""
    end_markers = postings.filter(F.col("term") == _END_TERM)
    return end_markers.select("key", F.col("position").cast("long").alias("n_words"))


def find_phrases(postings: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Find all matches of ``phrases``, a DataFrame with a unique ``phrase`` and a ``terms`` array.

    A phrase matches at a start position if every word is at its expected position or up to
    ``slack`` positions later, and at least one word is unshifted. This allows for inserted words.
    Repeated words within ``slack`` of each other may match the same posting.
    Returns ``key``, ``phrase``, the ``first`` and ``last`` positions, and whether the match is
    ``exact`` (no word is shifted).
    """
    phrases = phrases.select("phrase", "terms")
    phrase_terms = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    # Maximum distance from the start of a match to any of its words.
    max_span = (phrase_terms.agg(F.max("offset")).first()[0] or 0) + slack
    rarest_pairs = _find_rarest_term_pairs(postings, phrase_terms)
    starts = materialize(
        _find_candidate_starts(postings, rarest_pairs, slack, max_span), "starts"
    )

    candidates = lookup_join(
        _assign_position_blocks(starts, "start", max_span), phrases, ["phrase"]
    )
    candidate_postings = bloom_filter_candidates(
        postings, postings["key"], starts.select("key")
    )
    # Overlap each block with the start of the next to cover matches that cross the boundary.
    candidate_postings = _deduplicate_postings(
        _assign_position_blocks(
            candidate_postings, "position", max_span, before=max_span
        )
    )
    distance = F.col("position") - F.col("start")
    span_postings = candidates.join(candidate_postings, ["key", "block"]).filter(
        distance.between(0, max_span)
    )

    is_term_match = F.get("terms", distance - F.col("shift")) == F.col("term")
    # Use only the first matching posting for each word, so that each word is counted once.
    is_nearest = F.col("gap").isNull() | (F.col("gap") > F.col("shift"))
    matched_terms = span_postings.withColumn("shift", _explode_range(0, slack)).filter(
        is_term_match & is_nearest
    )
    matches = matched_terms.groupBy(
        "key", "phrase", "start", F.size("terms").alias("length")
    ).agg(
        ((count_rows() == F.col("length")) & (F.min("shift") == 0)).alias("whole"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        (F.max("shift") == 0).alias("exact"),
    )
    return matches.filter("whole").select("key", "phrase", "first", "last", "exact")


def _explode_range(low: int, high: int) -> Column:
    return F.explode(F.sequence(F.lit(low), F.lit(high)))


def _find_rarest_term_pairs(postings: DataFrame, phrase_terms: DataFrame) -> DataFrame:
    """Return the two least frequent terms of each phrase whose terms are all in the index."""
    term_counts = lookup_join(phrase_terms, postings.groupBy("term").count(), ["term"])
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
    ranked = term_counts.groupBy("phrase", "length").agg(by_frequency.alias("words"))
    pairs = ranked.filter(F.size("words") == F.col("length")).select(
        "phrase",
        F.get("words", 0).alias("rarest"),
        F.coalesce(F.get("words", 1), F.get("words", 0)).alias("second"),
    )
    return materialize(pairs, "anchors")


def _find_candidate_starts(
    postings: DataFrame, pairs: DataFrame, slack: int, max_span: int
) -> DataFrame:
    """Find start positions by intersecting the offset-adjusted postings of the two rarest terms."""
    anchors = pairs.select(
        "phrase",
        F.col("rarest.term").alias("seed_term"),
        F.col("rarest.offset").alias("seed_offset"),
        "second.term",
        "second.offset",
    )
    rarest_lists, second_lists = (
        lookup_join(postings, pairs.select(term_col).distinct(), ["term"], "left_semi")
        for term_col in ("rarest.term", "second.term")
    )
    seeds = rarest_lists.select("key", "term", "position").toDF(
        "key", "seed_term", "seed"
    )
    seeds = _assign_position_blocks(
        seeds, "seed", max_span, before=max_span, after=max_span
    )
    second_postings = _deduplicate_postings(
        _assign_position_blocks(second_lists, "position", max_span)
    )
    within_span = F.abs(F.col("position") - F.col("seed")) <= max_span
    nearby_pairs = seeds.join(second_postings, ["key", "block"]).filter(within_span)

    start = F.col("seed") - F.col("seed_offset")
    is_aligned = F.abs(F.col("position") - F.col("offset") - start) <= slack
    aligned_pairs = lookup_join(nearby_pairs, anchors, ["seed_term", "term"]).filter(
        is_aligned
    )
    shifted = aligned_pairs.withColumn("shift", _explode_range(0, slack))
    return shifted.select(
        "key", "phrase", (start - F.col("shift")).alias("start")
    ).distinct()


def _assign_position_blocks(
    rows: DataFrame, position_col: str, max_span: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Derive a ``block`` from ``position_col`` and repartition by ``key`` and ``block``.

    A row is also replicated to any block within ``before`` or ``after`` positions of it. Blocks
    spread a long document across tasks and keep the work linear in its length.
    """
    block_size = _OCCURRENCES_PER_BLOCK * (max_span + 1)
    first_block, last_block = (
        ((F.col(position_col) + delta) / block_size).cast("int")
        for delta in (-before, after)
    )
    with_blocks = rows.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    # Spark sizes partitions by bytes, and these rows compress so well that tasks would get too many.
    return with_blocks.repartition(
        get_shuffle_partitions(rows.sparkSession), "key", "block"
    )


def _deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Deduplicate postings per block and add the ``gap`` to the term's previous position."""
    term_window = Window.partitionBy("key", "block", "term").orderBy("position")
    with_gaps = postings.withColumn(
        "gap", F.col("position") - F.lag("position").over(term_window)
    )
    return with_gaps.filter(F.col("gap").isNull() | (F.col("gap") > 0))
