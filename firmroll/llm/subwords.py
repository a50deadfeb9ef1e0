"""Task-local encoding of texts into subword IDs from a public BPE vocabulary."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken

from firmroll.llm.words import TokenizedTexts

# BPE merges apply within a word and its leading space. Very long words are split into chunks,
# which keeps encoding time linear without truncating them.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}| "

_WORD_BATCH_SIZE = 50_000


class SubwordEncoder:
    """Encodes words with a byte-level vocabulary and appends an EOS token to each text."""

    def __init__(self, vocabulary: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self.encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.piece_bytes = np.array([len(token) for token in vocabulary])
        self.end = len(vocabulary)
        self.id_type = id_type(len(vocabulary) + 1)

    def spell(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token IDs of each word."""
        starts = range(0, max(len(words), 1), _WORD_BATCH_SIZE)
        return pa.concat_arrays(
            [self._spell(words.slice(i, _WORD_BATCH_SIZE)) for i in starts]
        )

    def encode(
        self, words: TokenizedTexts, cached_ids: pa.ListArray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text.

        Each distinct word is encoded once, unless it already has an entry in ``cached_ids``.
        """
        # Treat the EOS token as one extra word.
        eos = pa.array([np.array([self.end], self.id_type)])
        if cached_ids is None:
            cached_ids = pa.nulls(len(words.distinct), eos.type)
        is_new = cached_ids.is_null().to_numpy(zero_copy_only=False)
        encodings = pa.concat_arrays(
            [cached_ids, eos, self.spell(words.distinct.filter(is_new))]
        )
        indices = np.where(
            is_new, len(cached_ids) + np.cumsum(is_new), np.arange(len(cached_ids))
        )
        ids = encodings.take(
            np.insert(indices[words.ids], words.bounds[1:], len(cached_ids))
        )
        bounds = ids.offsets.to_numpy()[words.bounds + np.arange(len(words.bounds))]
        return ids.values.to_numpy(), bounds.astype(np.int64)

    def _spell(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode all words in one call and recover word boundaries from the token byte lengths."""
        joined = b" ".join([b"", *words.to_numpy(zero_copy_only=False)])
        text = joined.decode(errors="replace")
        ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) == ord(" ")
        )
        word_starts = np.searchsorted(
            np.cumsum(self.piece_bytes[ids]), space_offsets, "right"
        )
        return pa.ListArray.from_arrays(
            np.append(word_starts, len(ids)), ids.astype(self.id_type)
        )


def id_type(vocab_size: int) -> np.dtype:
    """Return the smallest dtype that holds every ID below ``vocab_size``."""
    return np.min_scalar_type(vocab_size - 1)
