"""Fixtures for the corpus operators."""

import pytest

from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
