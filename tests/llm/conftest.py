"""Shared fixtures for the corpus operator tests."""

from pathlib import Path

import pytest

from firmroll.llm.vocabulary import read_vocabulary


@pytest.fixture(scope="session")
def corpus_tables(small_tables):
    """Return the path to a sample corpus of 1,000 documents with labels and a benchmark."""
    return str(Path(small_tables).with_name("sf0.01"))


@pytest.fixture(scope="session")
def pieces():
    return read_vocabulary()
