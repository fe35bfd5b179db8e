"""Fixtures for the sample corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_docs(data_dir):
    """Return the rows of `documents`, keyed by `doc_id`."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sample_texts(sample_docs):
    """Return the texts of `documents`, keyed by `doc_id`, with nulls replaced by empty strings."""
    return {doc_id: row["text"] or "" for doc_id, row in sample_docs.items()}


@pytest.fixture(scope="session")
def sample_labels(data_dir):
    """Return the rows of `labels`."""
    return pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
