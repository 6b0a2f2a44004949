"""Tests that operators that write files or assign indices are idempotent under task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tests.test_retries import inject_first_attempt_failure
from tilth.llm import language_model
from tilth.llm.queries import write_and_verify_tokens


@pytest.fixture
def corpus(odd):
    return odd.select("doc_id", "text")


def test_token_files_are_unaffected_by_task_retries(corpus):
    assert_rows_equal(
        write_and_verify_tokens(inject_first_attempt_failure(corpus)),
        write_and_verify_tokens(corpus),
    )


def test_scores_are_unaffected_by_task_failure_after_trie_write(
    corpus, out, monkeypatch
):
    expected = language_model.train_and_score(corpus, F.lit(True), out)
    original_build = language_model._ModelMetadata.build

    def build_and_fail(model, messages):
        result = original_build(model, messages)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")
        return result

    monkeypatch.setattr(language_model._ModelMetadata, "build", build_and_fail)
    assert_rows_equal(
        language_model.train_and_score(
            inject_first_attempt_failure(corpus), F.lit(True), f"{out}-2"
        ),
        expected,
    )
