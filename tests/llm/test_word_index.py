"""Tests for word index lookups in a large vocabulary."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from firmroll.llm.word_index import WordIndex

# Synthetic data: edge-case bytes, a range of word lengths, and words that differ only in the middle.
WORDS = [
    *(b"", b"\x00", b"\x00\x00", b"\xff" * 8, "ação".encode()),
    *(b"a" * size for size in range(1, 40)),
    *(b"same-start-%d-same-ending" % number for number in range(300)),
    *(b"%d" % number for number in range(3000)),
]


@pytest.mark.parametrize("listed", [[], WORDS[:1], WORDS[::2], WORDS[::-1]], ids=len)
def test_lookup_returns_exact_positions(listed):
    index = WordIndex(pa.array([b"sliced off", *listed]).slice(1))
    expected = {word: position for position, word in enumerate(listed)}
    for start in (0, 7, len(WORDS)):
        actual = index.places(pa.array(WORDS).slice(start))
        assert actual.to_pylist() == [expected.get(word) for word in WORDS[start:]]


def test_lookup_avoids_full_vocabulary_scan(monkeypatch):
    words = pa.array([b"w%d" % i for i in range(100_000)])
    hashed_counts = []
    original_index_in = pc.index_in

    def index_in_spy(values, value_set):
        hashed_counts.append(len(values) + len(value_set))
        return original_index_in(values, value_set)

    monkeypatch.setattr(pc, "index_in", index_in_spy)
    assert WordIndex(words).places(words[:1000]).to_pylist() == list(range(1000))
    assert sum(hashed_counts) < len(words) / 4
