"""Task-local construction and comparison of shingle sets and their bottom-k sketches."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from firmroll.llm.words import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of posting lists processed per matrix multiplication.
_POSTING_LIST_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Similarity:
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    A set's sketch holds its ``sketch_size`` smallest values under a single hash function. The
    cutoff for the sketch estimate is set far enough below ``percent`` that a pair exactly at the
    threshold is missed with probability at most ``miss_chance``. False negatives are much rarer
    for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-8

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.sketch_size < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    def least_shared(self) -> int:
        """Return the minimum overlap required per ``sketch_size`` values of two sets' union."""
        k, p = self.sketch_size, self.percent / 100
        binomial_pmf = (comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(
            1, sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct ASCII-lowercased shingles.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = split_words(texts, lower=True)
        padding = self.shingle_words - 1
        # Zero-pad each text to fill out short ones and keep shingles from spanning two texts.
        padded = np.insert(
            words.hashes()[words.ids], np.repeat(words.bounds[1:], padding), 0
        )
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            hashes += padded[offset : offset + len(hashes)]
            hashes ^= hashes >> np.uint64(32)
            hashes *= _HASH_MULTIPLIER
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(
            words.lengths() - padding, np.minimum(words.lengths(), 1)
        )
        return [
            _sorted_unique(hashes[start:end].view(np.int64))
            for start, end in zip(starts, ends)
        ]

    def links(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Return the edges of a spanning forest that connects the labels of similar texts.

        Sketch overlaps are computed from posting lists and converted to similarity estimates
        using the union sketch. Candidate pairs are then verified on their full shingle sets.
        """
        sets = self.shingle_sets(texts)
        is_candidate = self._passes_estimate(sets) & (labels[:, None] != labels)
        candidates = np.flatnonzero(is_candidate.any(axis=1))
        if not len(candidates):
            return np.empty((0, 2), np.int64)
        overlap = _intersection_sizes([sets[i] for i in candidates])
        union = overlap.diagonal()[:, None] + overlap.diagonal() - overlap
        is_similar = is_candidate[np.ix_(candidates, candidates)] & (
            100 * overlap >= self.percent * union
        )
        return _build_star_edges(is_similar, labels[candidates])

    def _passes_estimate(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the pairs whose estimated similarity meets the cutoff.

        Two sketches cover the full union of their sets up to the smaller of their maximum values.
        """
        k = self.sketch_size
        no_limit = np.iinfo(np.int64).max
        sketches = [values[:k] for values in sets]
        limits = np.array(
            [values[k - 1] if len(values) > k else no_limit for values in sets]
        )
        sample_sizes = np.array(
            [sketch.searchsorted(limits, "right") for sketch in sketches]
        )
        overlap = _intersection_sizes(sketches)
        return overlap * k >= self.least_shared() * (
            sample_sizes + sample_sizes.T - overlap
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from the posting lists of shared values."""
    sizes = [len(values) for values in sets]
    values = np.concatenate(sets)
    order = np.argsort(values)
    values, set_ids = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.append(False, values[1:] == values[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    list_ids = np.cumsum(~is_duplicate[is_shared]) - 1
    set_ids = set_ids[is_shared]

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_lists = list_ids.max(initial=-1) + 1
    for offset in range(0, n_lists, _POSTING_LIST_BATCH_SIZE):
        start, end = list_ids.searchsorted([offset, offset + _POSTING_LIST_BATCH_SIZE])
        incidence = np.zeros(
            (len(sets), min(_POSTING_LIST_BATCH_SIZE, n_lists - offset)), np.float32
        )
        incidence[set_ids[start:end], list_ids[start:end] - offset] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _build_star_edges(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return edges from each connected component's smallest label to its other labels."""
    adjacency = adjacency | (labels[:, None] == labels)
    roots = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for start in np.argsort(labels):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = labels[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return np.column_stack([roots, labels])[roots != labels]
