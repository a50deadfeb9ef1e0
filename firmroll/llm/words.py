"""Tokenize Arrow batches of text within a task, without creating a Python object per token."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. The intermediate arrays are several times larger.
_SLICE_BYTES = 4 * 1024**2


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: those of text i are ``distinct[ids[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.BinaryArray
    ids: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct token, stable across processes."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.distinct))

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's tokens, given one value per distinct token."""
        return segment_sums(token_values[self.ids], self.bounds)


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split texts into tokens on ASCII whitespace. The texts must not be null.

    If ``lower`` is set, ASCII letters are lowercased first.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    ids = encoded.indices.to_numpy()
    bounds = tokens.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces empty tokens.
    empty_indices = np.flatnonzero(ids == encoded.dictionary.index(b"").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        bounds - np.searchsorted(empty_indices, bounds),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``limit`` bytes of ``column``."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            total_bytes = int(sizes.sum()) + 1
            slice_ids = (
                (np.cumsum(sizes) - sizes) * -(-total_bytes // limit) // total_bytes
            )
            bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values[bounds[i]:bounds[i + 1]]`` for each i. The bounds must span all values."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums
