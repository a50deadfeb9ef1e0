"""Word vectors from random indexing (Kanerva et al., 2000), with per-text pooling.

Every word has a sparse random index vector. Its context vector is the sum of the index vectors
of its neighbours throughout the corpus, so words in similar contexts get similar vectors.
Words are hashed into a fixed number of slots, which bounds the table size for any vocabulary.
A word's shape (its length and character classes) is indexed in the same way; that half of the
vector is informative even for a word that occurs only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firmroll.llm.corpus import select_keyed_texts
from firmroll.llm.exchange import sum_over_tasks
from firmroll.llm.words import TokenizedTexts, slice_batches, split_words

_DIMENSIONS = 32
_SIGNS = (1, -1, 1, -1)

# A word shape has one bit per character class, plus one for all other bytes.
_CHARACTER_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:'\"()-",
)
_LENGTH_BUCKET_BOUNDS = (2, 3, 5, 8, 12, 18, 30)

_WORD_SLOTS = 1 << 15
_TOTAL_SLOTS = _WORD_SLOTS + (2 << len(_CHARACTER_CLASSES)) * (
    len(_LENGTH_BUCKET_BOUNDS) + 1
)

# Number of word vectors held in memory at once when pooling a long text.
_POOLING_BATCH_SIZE = 4096

_SHORT_TEXT_WORDS = 8

# For each half of the word vectors: the mean, the standard deviation and the lag-1 autocorrelation,
# which indicates repetition. The last feature is the log of the text length.
FEATURES = 2 * (2 * _DIMENSIONS + 1) + 1


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per word slot or shape slot."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text into ``FEATURES`` values, all zero if the text has no words."""
        words = split_words(texts)
        vectors = np.hstack([self.table[slots] for slots in _compute_slots(words)])
        sums = np.zeros((len(texts), 3, 2 * _DIMENSIONS))
        for text_sums, start, end in zip(
            sums, words.bounds.tolist(), words.bounds[1:].tolist()
        ):
            for offset in range(start, end, _POOLING_BATCH_SIZE):
                window = vectors.take(
                    words.ids[offset:end][: _POOLING_BATCH_SIZE + 1], axis=0
                )
                batch = window[:_POOLING_BATCH_SIZE]
                diffs = window[1:] - window[:-1]
                text_sums[0] += np.einsum("ij->j", batch)
                text_sums[1] += np.einsum("ij,ij->j", batch, batch)
                text_sums[2] += np.einsum("ij,ij->j", diffs, diffs)
        lengths = words.lengths()[:, None]
        mean, mean_sq, mean_sq_diff = sums.transpose(1, 0, 2) / np.maximum(lengths, 1)
        variance = np.maximum(mean_sq - mean**2, 0)
        total_sq_diff, total_var = (
            x.reshape(-1, 2, _DIMENSIONS).sum(axis=2) for x in (mean_sq_diff, variance)
        )
        # Under random word order, the expected squared difference is twice the variance.
        # Shrink the estimate towards zero for short texts, where it is unreliable.
        autocorr = (
            (1 - total_sq_diff / (2 * total_var + 1e-3))
            * lengths
            / (lengths + _SHORT_TEXT_WORDS)
        )
        return np.hstack(
            [mean, np.sqrt(variance), autocorr, np.log1p(lengths)], dtype=np.float32
        )


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Learn context vectors for all words in one pass over the corpus, using exact integer sums."""
    index_dims = np.random.default_rng(0).integers(
        _DIMENSIONS, size=(len(_SIGNS), _TOTAL_SLOTS), dtype=np.int8
    )

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(_TOTAL_SLOTS * _DIMENSIONS, np.int64)
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            last_positions = words.bounds[1:][words.lengths() > 0] - 1
            pair_starts = np.delete(np.arange(len(words.ids)), last_positions)
            for slots in _compute_slots(words):
                left = slots[words.ids[pair_starts]]
                right = slots[words.ids[pair_starts + 1]]
                for offsets, neighbours in (left * _DIMENSIONS, right), (
                    right * _DIMENSIONS,
                    left,
                ):
                    for dims, sign in zip(index_dims, _SIGNS):
                        np.add.at(sums, offsets + dims.take(neighbours), sign)
        return sums

    texts = select_keyed_texts(docs).select("text")
    table = sum_over_tasks(texts, sum_contexts, _TOTAL_SLOTS * _DIMENSIONS).reshape(
        _TOTAL_SLOTS, _DIMENSIONS
    )
    # Add each word's own index vector once, so words without neighbours still get a vector.
    for dims, sign in zip(index_dims, _SIGNS):
        table[np.arange(_TOTAL_SLOTS), dims] += sign
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return WordVectors(table.astype(np.float32))


def _compute_slots(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word slot and shape slot of each distinct word."""
    class_bits = np.full(256, 1 << len(_CHARACTER_CLASSES), np.uint8)
    for bit, members in enumerate(_CHARACTER_CLASSES):
        class_bits[list(members)] = 1 << bit
    lengths = pc.binary_length(words.distinct).to_numpy()
    word_bytes = np.frombuffer(words.distinct.buffers()[2], np.uint8, lengths.sum())
    class_masks = np.bitwise_or.reduceat(
        np.append(class_bits[word_bytes], 0), np.cumsum(lengths) - lengths
    )
    shapes = class_masks * (len(_LENGTH_BUCKET_BOUNDS) + 1) + np.searchsorted(
        _LENGTH_BUCKET_BOUNDS, lengths, "right"
    )
    return (words.hashes() % _WORD_SLOTS).astype(np.int64), _WORD_SLOTS + shapes
