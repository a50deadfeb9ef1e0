"""Count greedy WordPiece tokens without materializing them.

The automaton follows Song et al., "Fast WordPiece Tokenization" (2021), but stores the number
of popped tokens instead of the tokens themselves. The job runs in one pass without a shuffle.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from firmroll.llm.exchange import broadcast_model
from firmroll.llm.words import slice_batches, split_words

_ROOT = 0
_NO_LINK = -1

# Common words recur often, so each task caches the token counts of this many words.
_WORD_CACHE_SIZE = 1 << 18

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class PieceAutomaton:
    """A byte-level vocabulary trie with failure links, for matching without backtracking.

    When no edge matches, greedy matching would emit some tokens and continue with the remaining
    suffix. ``pops`` holds the number of tokens emitted, and ``links`` the node for that suffix.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        children, terminal_nodes = [{}], set()
        for token in filter(None, vocabulary):
            node = _ROOT
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)

        self.edges = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        self.links = [_NO_LINK] * len(children)
        self.pops = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _ROOT, 1
                    continue
                fallback = self.links[parent]
                n_popped = self.pops[parent]
                while fallback != _NO_LINK and byte not in children[fallback]:
                    fallback, n_popped = (
                        self.links[fallback],
                        n_popped + self.pops[fallback],
                    )
                if fallback != _NO_LINK:
                    self.links[node], self.pops[node] = (
                        children[fallback][byte],
                        n_popped,
                    )

    def count(self, word: bytes) -> int:
        """Count a word's tokens in linear time; return 0 if greedy matching fails."""
        get_child = self.edges.get
        links = self.links
        pops = self.pops
        node, n_tokens = _ROOT, 0
        for byte in b" " + word:
            while (child := get_child(node << 8 | byte)) is None:
                node, n_tokens = links[node], n_tokens + pops[node]
                if node == _NO_LINK:
                    return 0
            node = child
        while node > _ROOT:
            node, n_tokens = links[node], n_tokens + pops[node]
        return n_tokens if node == _ROOT else 0


def count_tokens(
    docs: DataFrame,
    vocabulary: Sequence[bytes],
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Texts are split on ASCII whitespace. Each word, regardless of length, is tokenized by greedy
    longest-prefix matching against ``vocabulary``. A word that cannot be fully matched counts as
    one unknown token, which never happens with a byte-level vocabulary.

    Null, empty or blank texts have no tokens. Rows are counted independently, so null IDs and
    duplicates need no special handling. Other columns are ignored; empty input yields no rows.
    """
    get_automaton = broadcast_model(docs.sparkSession, PieceAutomaton(vocabulary))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_count = lru_cache(_WORD_CACHE_SIZE)(get_automaton().count)
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            distinct = words.distinct.to_numpy(zero_copy_only=False)
            counts = np.fromiter(map(cached_count, distinct), np.int64, len(distinct))
            totals = (
                words.lengths(),
                words.totals(np.maximum(counts, 1)),
                words.totals(counts == 0),
            )
            yield pa.record_batch(
                [batch["carried"], *totals], ["carried", *_COUNT_COLUMNS]
            )

    texts = docs.select(
        F.struct(*carry).alias("carried"), F.coalesce("text", F.lit("")).alias("text")
    )
    fields = [
        texts.schema["carried"],
        *(StructField(name, LongType()) for name in _COUNT_COLUMNS),
    ]
    return texts.mapInArrow(count_partition, StructType(fields)).select(
        "carried.*", *_COUNT_COLUMNS
    )
