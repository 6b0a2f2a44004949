"""Tests for index-based benchmark decontamination, checked against a brute-force n-gram scan."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException

from tests.llm.samples import documents, append_conflicting_values, make_edge_case_rows
from tests.support import assert_rows_equal, make_df, load
from tilth.llm.decontamination import (
    build_index,
    build_contamination_report,
    find_matches,
    remove_contaminated,
    search_index,
)
from tilth.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination_report(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).update(
                [] if item_id is None else [str(item_id)]
            )
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


def test_handles_edge_case_documents_and_benchmark_items(spark, odd):
    texts = {doc_id: text for doc_id, text, _ in make_edge_case_rows()}
    items = [
        (2, texts[3].upper()),
        (10, ", ".join(texts[3].split()[5:30])),
        (None, texts[5]),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (5, "WORD"),
        (5, "WORD"),
        (5, "x-y"),
        (6, " ".join(texts[43].split()[-300:])),
        (7, "unheard of"),
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    expected = list(reference_contamination_report(make_edge_case_rows(), items))
    assert_rows_equal(
        build_contamination_report(odd, find_matches(odd, benchmark_df, slop=1)).drop(
            "n_near"
        ),
        expected,
    )
    clean_rows = [
        row
        for row, (_, _, num_hits, _) in zip(make_edge_case_rows(), expected)
        if not num_hits
    ]
    assert len(clean_rows) == len(expected) - 8
    assert_rows_equal(
        remove_contaminated(odd, benchmark_df), append_conflicting_values(clean_rows)
    )


def test_handles_high_frequency_terms(spark, as_on_a_cluster):
    rng = random.Random(3)
    rows = [(doc_id, " ".join(rng.choices("ab", k=400))) for doc_id in range(12)] + [
        (12, "a " * 5000)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=7 + item_id))) for item_id in range(8)
    ] + [(8, "a " * 11)]
    corpus_df = documents(spark, rows)
    report_df = build_contamination_report(
        corpus_df, find_matches(corpus_df, make_df(spark, BENCHMARK_SCHEMA, items))
    )
    assert_rows_equal(
        report_df.drop("n_near"), reference_contamination_report(rows, items)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_proximity_search_allows_gaps_but_not_reordering(spark, out, slop):
    texts = [
        "a b c d",
        "x a x b c d",
        "a b x c x d x",
        "a x x b c x d",
        "a c b d",
        "x " * 126 + "a b x x c d",
        "a b c",
    ]
    corpus_df = documents(spark, list(enumerate(texts)))
    matches_df = search_index(
        build_index(corpus_df, out),
        corpus_df,
        make_df(spark, BENCHMARK_SCHEMA, [(1, "A b, c; d")]),
        slop=slop,
    )
    near_matches = [(1, 1, 5, 1), (2, 0, 5, 2), (5, 126, 131, 2)]
    assert_rows_equal(
        matches_df.select("doc_id", "first_word", "last_word", "gaps"),
        [(0, 0, 3, 0), *(near_matches if slop else [])],
    )


def test_handles_empty_corpus_or_benchmark(spark, no_documents):
    assert remove_contaminated(
        no_documents, make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
    corpus_df = documents(spark, [(1, "a b")])
    assert_rows_equal(
        build_contamination_report(
            corpus_df, find_matches(corpus_df, make_df(spark, BENCHMARK_SCHEMA, []))
        ),
        [(1, 2, 0, 0, [])],
    )


def test_benchmark_overlap_matches_reference_on_sample_corpus(spark, small):
    rows, items = (
        [tuple(row.values()) for row in load(small, name)]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            num_words,
            num_hits,
            len(matched_ids),
            sha256(",".join(matched_ids).encode()).hexdigest(),
            num_hits > 0,
        )
        for doc_id, num_words, num_hits, matched_ids in reference_contamination_report(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, small).drop("n_near"), expected)


def test_build_index_does_not_overwrite_existing_files(no_documents, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        build_index(no_documents, str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["keep"]
