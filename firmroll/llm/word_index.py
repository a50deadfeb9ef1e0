"""A task-local hash index for repeated lookups in a large word list without scanning it."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Mask n selects the first n of eight bytes.
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordIndex:
    """A hash index over distinct ``words``, which Arrow alone would rehash on every lookup.

    Each slot holds one word, and matches are verified by a full byte comparison. Words displaced
    by a hash collision fall back to an Arrow lookup, so there are no false negatives.
    """

    def __init__(self, words: pa.BinaryArray):
        self.words = words
        self.bits = len(words).bit_length() + 1
        slots = _hash_to_slots(words, self.bits)
        indices = np.arange(len(words), dtype=np.int32)
        self.table = np.full(1 << self.bits, -1, np.int32)
        self.table[slots] = indices
        self.ousted_places = np.flatnonzero(self.table.take(slots) != indices)
        self.ousted = words.take(self.ousted_places)

    def places(self, query_words: pa.BinaryArray) -> pa.Array:
        """Return the index of each of the distinct ``query_words``, or null if it is not found."""
        indices = self.table.take(_hash_to_slots(query_words, self.bits))
        is_found = pc.equal(
            self.words.take(pa.array(indices, mask=indices < 0)), query_words
        )
        misses = np.flatnonzero(
            ~is_found.fill_null(False).to_numpy(zero_copy_only=False)
        )
        indices[misses] = -1
        matches = (
            pc.index_in(self.ousted, query_words.take(misses)).fill_null(-1).to_numpy()
        )
        indices[misses[matches[matches >= 0]]] = self.ousted_places[matches >= 0]
        return pa.array(indices, mask=indices < 0)


def _hash_to_slots(words: pa.BinaryArray, bits: int) -> np.ndarray:
    """Hash the first and last eight bytes of each word to a slot in ``[0, 2**bits)``."""
    if not len(words):
        return np.empty(0, np.int64)
    _, offsets, content = words.buffers()
    bounds = np.frombuffer(offsets, np.int32, words.offset + len(words) + 1)[
        words.offset :
    ]
    padded = b"".join([content, bytes(8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    masks = _BYTE_MASKS.take(np.diff(bounds), mode="clip")
    hashes = np.zeros(len(words), np.uint64)
    for starts in (bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - 8)):
        hashes ^= uint64_windows[starts] & masks
        hashes *= _HASH_MULTIPLIER
    hashes >>= np.uint64(64 - bits)
    return hashes.view(np.int64)
