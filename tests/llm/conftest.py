"""Corpus fixtures shared by the LLM operator tests."""

import pytest

from tests.llm.samples import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
