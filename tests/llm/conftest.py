"""Fixtures for edge-case and empty document DataFrames."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    """An empty documents DataFrame."""
    return documents(spark, [])
