"""A smoothed word unigram model from exact counts, used as a baseline for language model scores.

The vocabulary grows with the corpus, so only a bounded number of frequent words is broadcast.
These make up most of any text and would be hot keys in a join. Counts for all other words are
looked up with a shuffle join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.words import TokenizedTexts, slice_batches, split_words
from firmroll.operators.skew import salted_join
from firmroll.sources.parquet import write_scratch

SMOOTHING = 0.1

# Limits on the broadcast vocabulary: the number of words, and the length of each in bytes.
FREQUENT_WORDS = 1_000_000
_LONGEST_FREQUENT_WORD = 32

# Words are never empty, so the empty string can serve as the end-of-text token.
_END_TOKEN = b""

UNIGRAM_STATS_SCHEMA = (
    "n_tokens bigint, n_known bigint, gain double, rare array<binary>"
)


@dataclass(frozen=True)
class FrequentWords:
    """Frequent word counts, with corpus totals for end tokens, all tokens and distinct tokens."""

    words: pa.BinaryArray
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int

    def tally(
        self, words: TokenizedTexts, indices: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute the ``UNIGRAM_STATS_SCHEMA`` columns per text, leaving ``rare`` words unscored.

        ``indices`` holds each distinct word's index in the frequent words, or null if it is rare.
        ``gain`` is the log-probability gain of the known tokens over scoring them as unknown.
        """
        counts = pc.take(self.counts, indices).fill_null(0).to_numpy()
        is_rare = counts == 0
        n_rare = words.totals(is_rare)
        rare_words = words.distinct.take(words.ids[is_rare[words.ids]])
        end_gain = log10(1 + self.ends / SMOOTHING)
        return {
            "n_tokens": words.lengths() + 1,
            "n_known": words.lengths() - n_rare + (self.ends > 0),
            "gain": words.totals(np.log10(1 + counts / SMOOTHING)) + end_gain,
            "rare": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(n_rare)), rare_words
            ),
        }


def count_words(
    texts: DataFrame, max_frequent_words: int = FREQUENT_WORDS
) -> tuple[DataFrame, FrequentWords]:
    """Count the tokens in ``text`` and split them by frequency.

    Returns the rare tokens as materialized ``word`` and ``count`` rows, and the frequent ones.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], lower=True)
            counts = np.bincount(words.ids, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct, "count": counts})
            yield pa.record_batch({"word": [_END_TOKEN], "count": [batch.num_rows]})
        pa.default_memory_pool().release_unused()

    word, count = F.col("word"), F.col("count")
    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, count bigint"
    )
    word_counts = write_scratch(
        partial_counts.groupBy("word").agg(F.sum(count).alias("count")),
        "words",
        tokens=F.sum(count),
        ends=F.sum(F.when(word == _END_TOKEN, count)),
    )
    # Bucket words by the bit length of their count, and select only whole buckets as frequent.
    is_short = F.length(word) <= _LONGEST_FREQUENT_WORD
    count_bits = F.when(is_short, F.length(F.bin(count))).otherwise(0)
    histogram = sorted(
        word_counts.rows.filter(is_short).groupBy(count_bits).count().collect(),
        reverse=True,
    )
    running_totals = accumulate(size for _, size in histogram)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, running_totals)
        if total <= max_frequent_words
    ]
    frequent = word_counts.rows.filter(count_bits.isin(top_buckets)).toArrow()
    return word_counts.rows.filter(~count_bits.isin(top_buckets)), FrequentWords(
        frequent["word"].combine_chunks(),
        frequent["count"].to_numpy(),
        word_counts.counts["ends"] or 0,
        word_counts.counts["tokens"] or 0,
        word_counts.row_count,
    )


def compute_baseline_scores(
    stats: DataFrame, rare_counts: DataFrame, frequent: FrequentWords
) -> DataFrame:
    """Compute baseline scores from per-text unigram statistics.

    Returns ``row``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.
    """
    occurrences = stats.select("row", F.explode("rare").alias("word"))
    matched = salted_join(occurrences, rare_counts, ["word"])
    rare_stats = matched.select(
        "row", F.lit(0), F.lit(1), F.log10(1 + F.col("count") / SMOOTHING)
    )
    all_stats = stats.select("row", "n_tokens", "n_known", "gain").union(rare_stats)
    unknown_log_prob = log10(
        SMOOTHING / (frequent.tokens + SMOOTHING * (frequent.distinct + 1))
    )
    return all_stats.groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(frequent.tokens).cast("long").alias("train_tokens"),
        (F.sum("gain") + F.sum("n_tokens") * unknown_log_prob).alias("base_score"),
    )
