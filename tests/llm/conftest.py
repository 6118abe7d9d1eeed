"""Shared data fixtures for the corpus operator tests."""

import pytest

from driftline.llm.byte_pairs import read_ranks
from driftline.llm.queries import BYTE_RANKS_FILE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def corpus(market: str) -> str:
    """Return the path to a corpus of 1,000 documents with labels, pages, embeddings and a benchmark."""
    return market


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    """Load the token ranks of a public byte-level BPE vocabulary."""
    return read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
