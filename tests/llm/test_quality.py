"""Tests for the word rules (against reference counts) and compression bands. Low-quality samples are synthetic."""

import base64
import random
from collections import Counter

from tests.llm.samples import (
    documents,
    append_conflicting_values,
    make_edge_case_rows,
    generate_text,
    split,
)
from tests.support import assert_rows_equal, load
from tilth.llm.quality import QualityRules, assess_quality, fit_bands, filter_by_quality
from tilth.llm.queries import read_corpus_table, quality_verdicts


def reference_quality_counts(doc_id, text):
    words = split(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    return (
        *(doc_id, len(words), sum(len(word.decode()) for word in words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(bool(split(line)) and line in lines[:i] for i, line in enumerate(lines)),
        *(repeated_words, len(words) < 10 or 100 * repeated_words > 20 * len(words)),
    )


def test_edge_case_rows_and_empty_input(odd, no_documents):
    expected = [
        reference_quality_counts(doc_id, text)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_rows_equal([row[:7] for row in assess_quality(odd).collect()], expected)
    assert_rows_equal(
        filter_by_quality(odd),
        append_conflicting_values(
            [
                row
                for row, counts in zip(make_edge_case_rows(), expected)
                if not counts[-1]
            ]
        ),
    )
    assert (
        assess_quality(no_documents).isEmpty()
        and filter_by_quality(no_documents).isEmpty()
    )


def test_counts_match_hand_computed_examples(spark):
    repeated_text = "a b c d e " + " ".join(f"w{i}" for i in range(40)) + " a b c d e"
    rows = [
        (1, "é #\n \n \né #\né #\r\n<|>"),
        (2, "x " * 6),
        (3, repeated_text),
        (4, repeated_text.replace("w0 ", "")),
    ]
    expected = [(1, 7, 9, 6, 1, 0, True), (2, 6, 6, 0, 0, 6, True)]
    expected += [(3, 50, 120, 0, 0, 10, False), (4, 49, 118, 0, 0, 10, True)]
    assert_rows_equal(
        [row[:7] for row in assess_quality(documents(spark, rows)).collect()], expected
    )


def test_compression_bands_reject_documents_that_pass_word_rules(spark):
    template = "\n".join(f"Buy cheap item {i} today" for i in range(400))
    noise = base64.encodebytes(random.Random(1).randbytes(9000)).decode()
    cyrillic = generate_text(2000, 3).translate(
        {ord("a") + offset: 0x430 + offset for offset in range(26)}
    )
    corpus_df = documents(
        spark,
        list(
            enumerate(
                [template, noise, template + noise, generate_text(2000, 2), cyrillic]
            )
        ),
    )
    verdicts = assess_quality(corpus_df).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in verdicts)
    assert [row.reason for row in verdicts] == [
        "repetitive",
        "incompressible",
        "outlying_chunks",
        None,
        None,
    ]
    assert (
        filter_by_quality(corpus_df, QualityRules(bands=[(1, 0.0, 2.0)])).count() == 5
    )


def test_sample_corpus_retains_high_quality_documents(spark, small):
    verdicts = {row.doc_id: row for row in quality_verdicts(spark, small).collect()}
    expected = [
        reference_quality_counts(row["doc_id"], row["text"])
        for row in load(small, "documents")
    ]
    assert_rows_equal([row[:7] for row in verdicts.values()], expected)
    high_quality_rows = [
        verdicts[row["doc_id"]] for row in load(small, "labels") if row["quality"]
    ]
    assert all(row.kept != row.base_failed for row in high_quality_rows)


def test_fitted_bands_separate_held_out_documents_by_quality(
    spark, medium, no_documents
):
    labelled_df = read_corpus_table(spark, medium, "documents").join(
        read_corpus_table(spark, medium, "labels"), "doc_id"
    )
    rules = fit_bands(labelled_df.filter("quality = 1 AND doc_id % 4 > 0"), tail=0.01)
    held_out_df = labelled_df.filter("doc_id % 4 = 0")
    verdicts_df = (
        assess_quality(held_out_df, rules)
        .filter("NOT base_failed")
        .join(held_out_df, "doc_id")
    )
    pass_rates = dict(
        verdicts_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.6, pass_rates
    assert fit_bands(no_documents).bands == list(QualityRules().bands)


def test_verdicts_use_lower_bounds_learned_from_labels(spark, medium, tmp_path):
    labels_df = read_corpus_table(spark, medium, "labels")
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    labels_df.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    held_out_df = (
        quality_verdicts(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .filter("doc_id % 4 = 0 AND NOT base_failed")
    )
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.35, pass_rates
