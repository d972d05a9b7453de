"""Fixture for the sample corpus."""

import pytest


@pytest.fixture(scope="session")
def corpus(sample_shop) -> str:
    """A folder with a thousand documents, their labels, a benchmark, pages, embeddings and conversations."""
    return sample_shop
