"""Tests for the sharded n-gram trie model, checked against a dict-based reference model and a unigram baseline."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import documents, split_lowercase, make_edge_case_rows
from tests.support import assert_rows_equal
from tilth.llm.arrays import lengths_to_offsets, encode_varints, decode_varints
from tilth.llm.elias_fano import MonotoneSequence, encode_sequence
from tilth.llm.language_model import score_documents, train_and_score
from tilth.llm.ngram_trie import PROBABILITIES, quantise
from tilth.llm.queries import language_model_scores

INTEGER_LISTS = st.lists(
    st.integers(0, 300) | st.integers(0, 2**60), min_size=1, max_size=200
)


class ReferenceModel:
    def __init__(self, texts, order, rounding=lambda value: value):
        self.order, self.rounding = order, rounding
        ngrams = [ngram for text in texts for ngram in self.windows(text)]
        self.grams = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.grams.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def windows(self, text):
        tokens = (b"", *split_lowercase(text), b"")
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.followers[()] + 1)
        total = self.totals[ngram[:-1]] + 10
        rounding = self.rounding if len(ngram) > 1 else float
        discounted_prob = (
            rounding((self.grams[ngram] - 0.9) / total) if ngram in self.grams else 0
        )
        return min(
            1,
            discounted_prob
            + rounding((10 + 0.9 * self.followers[ngram[:-1]]) / total)
            * self.probability(ngram[1:]),
        )

    def row(self, doc_id, text, held_out):
        ngrams = self.windows(text)
        total = self.totals[()]
        unigram_counts = [self.grams[ngram[-1:]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 1) / (total + self.followers[()] + 1))
            for count in unigram_counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            doc_id,
            held_out,
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            total,
            base_score,
            score,
        )


def stored(probability):
    return float(PROBABILITIES[quantise(probability)])


@settings(deadline=None, database=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_lookup_and_search_match_sorted_array(numbers, probes):
    values = np.sort(numbers)
    targets = np.array(numbers + probes)
    sequence = MonotoneSequence(np.frombuffer(encode_sequence(values), np.uint8))
    assert np.array_equal(sequence[np.arange(len(values))], values)
    indices, is_exact_match = sequence.successor(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_exact_match, np.isin(targets, values))


@settings(deadline=None, database=None)
@given(st.lists(INTEGER_LISTS, min_size=2, max_size=5))
def test_varints_round_trip_from_sliced_array(int_lists):
    values, offsets = decode_varints(
        encode_varints(
            np.concatenate(int_lists), lengths_to_offsets(list(map(len, int_lists)))
        )[1:]
    )
    assert [
        values[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == int_lists[1:]


def test_encoded_size_and_quantisation_error_are_bounded():
    assert 8 * len(encode_sequence(np.arange(10_000) * 100)) < 10_000 * (
        2 + math.log2(100)
    )
    probabilities = np.logspace(-14, 0, 5000)
    assert (
        np.abs(np.log10(PROBABILITIES[quantise(probabilities)] / probabilities)).max()
        < 0.06
    )


def test_smoothed_probabilities_sum_to_one_for_any_context():
    model = ReferenceModel(["a b a b c", "b b", ""], 3)
    for context in [(b"",), (b"a", b"b"), (b"c", b"a"), (b"new", b"new")]:
        assert sum(
            model.probability((*context, word))
            for word in (b"a", b"b", b"c", b"", b"new")
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "tokens_per_shard", "chunk_bytes"),
    [(2, 10**6, 10**6), (3, 3000, 9000), (4, 900, 10**6)],
)
def test_edge_case_scores_match_reference_regardless_of_sharding(
    odd, out, order, tokens_per_shard, chunk_bytes
):
    def is_training_doc(doc_id):
        return doc_id is not None and doc_id >= 3 and doc_id != 20

    model = ReferenceModel(
        [text for doc_id, text, _ in make_edge_case_rows() if is_training_doc(doc_id)],
        order,
        stored,
    )
    size_options = {"tokens_per_shard": tokens_per_shard, "chunk_bytes": chunk_bytes}
    scores_df = train_and_score(
        odd, F.expr("doc_id >= 3 AND doc_id != 20"), out, order, **size_options
    )
    assert_rows_equal(
        scores_df,
        [
            model.row(doc_id, text, not is_training_doc(doc_id))
            for doc_id, text, _ in make_edge_case_rows()
        ],
    )


@pytest.mark.parametrize("order", [3, 4])
def test_high_frequency_context_does_not_skew_shards(spark, out, order):
    texts = [
        " ".join(f"one of the w{50 * doc_id + i}" for i in range(50))
        for doc_id in range(100)
    ]
    texts += [*["one of"] * 600, *[""] * 600]
    held_out_texts = ["one of us", "of the one of the new w7", "one", None]
    rows = list(enumerate([*held_out_texts, *texts], -len(held_out_texts)))
    size_options = {"tokens_per_shard": 1000, "chunk_bytes": 9000}
    scores_df = train_and_score(
        documents(spark, rows), F.expr("doc_id >= 0"), out, order, **size_options
    )
    model = ReferenceModel(texts, order, stored)
    assert_rows_equal(
        scores_df, [model.row(doc_id, text, doc_id < 0) for doc_id, text in rows]
    )
    shard_sizes = [file.stat().st_size for file in Path(out, "tries").iterdir()]
    assert len(shard_sizes) > 20 and max(shard_sizes) < 1.5 * np.mean(shard_sizes)


def test_saved_model_with_empty_shards_scores_unseen_documents(spark, out):
    texts = ["the " * 60, "the cat"]
    unseen_rows = [(7, "The CAT the dog"), (8, None), (9, "a b c d e f g h")]
    train_and_score(
        documents(spark, list(enumerate(texts))), F.lit(True), out, tokens_per_shard=4
    )
    model = ReferenceModel(texts, 3, stored)
    assert_rows_equal(
        score_documents(documents(spark, unseen_rows), out),
        [model.row(*row, True) for row in unseen_rows],
    )


def test_handles_empty_training_set_and_empty_input(spark, no_documents, out):
    assert_rows_equal(
        train_and_score(documents(spark, [(1, "a b")]), F.lit(False), out),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )
    assert train_and_score(no_documents, F.lit(True), f"{out}/other").isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small):
    held_out = language_model_scores(spark, small).filter("held_out").collect()
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )
    assert (
        sum(row.base_score < row.score < 0 for row in held_out)
        > 0.9 * len(held_out)
        > 0
    )
