"""Shared document fixture for the corpus tests."""

import pytest

from tests.llm.corpus import with_clashing_columns


@pytest.fixture
def documents(frame):
    """Return a factory for (id, text) DataFrames with a few partitions and colliding column names."""
    return lambda rows: with_clashing_columns(
        frame("doc_id long, text string", rows).coalesce(3)
    )
