"""End-to-end tests of the corpus pipeline stages. All documents are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, get_stage_path
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tilth.llm.token_files import read_token_files

BENCHMARK_QUESTION = (
    "Which of these four soils holds the most water after a week without rain?"
)


def write_tables(spark, rows, data_dir):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(
        spark, "item_id long, text string", [(1, BENCHMARK_QUESTION)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_stages_remove_expected_rows_and_failed_run_resumes(
    spark, tmp_path, out, monkeypatch
):
    long_text = generate_text(3000, 200)
    injected_rows = [
        (50, long_text, "a"),
        (51, f"{long_text} again", "b"),
        (52, "buy now " * 99, "c"),
    ]
    injected_rows.append(
        (
            53,
            f"{generate_text(200, 201)} {BENCHMARK_QUESTION.upper()} {generate_text(99, 202)}",
            "c",
        )
    )
    data_dir = write_tables(spark, [*make_edge_case_rows(), *injected_rows], tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "mix_sources", None)
        with pytest.raises(TypeError):
            corpus_pipeline.run_pipeline(spark, data_dir, out)
    paths_before_resume = set(Path(out).rglob("*"))
    result = corpus_pipeline.run_pipeline(spark, data_dir, out)
    assert paths_before_resume < set(Path(out).rglob("*"))
    assert len(list(Path(out).glob("*/rows"))) == len(STAGES)

    stage_dfs = [
        spark.read.parquet(f"{get_stage_path(spark, out, name)}/rows")
        for name, _ in STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    filtered, deduplicated, decontaminated, mixed = (df.collect() for df in stage_dfs)
    retained_ids = [*range(30), 4, None, 43, 50]
    for rows, ids in [
        (filtered, [*retained_ids, 53, 3, 3, 3, 44, 51]),
        (deduplicated, [*retained_ids, 53]),
        (decontaminated, retained_ids),
    ]:
        assert Counter(row.doc_id for row in rows) == Counter(ids)

    def count_words(rows, source):
        return sum(len(split(row.text)) for row in rows if row.source == source)

    assert {row.doc_id for row in mixed} <= set(retained_ids)
    assert count_words(mixed, "c") == 3 * count_words(
        decontaminated, "c"
    ) and count_words(mixed, None) < count_words(decontaminated, None)
    assert_rows_equal(result.select("doc_id"), [(row.doc_id,) for row in mixed])
    assert read_token_files(
        spark, f"{get_stage_path(spark, out, 'token_output')}/tokens"
    ).count() == len(mixed)

    make_df(spark, "item_id long, text string", [(2, long_text)]).write.parquet(
        f"{data_dir}/benchmark.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_pipeline(spark, data_dir, out)


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_tables(spark, [(1, None), (2, "short")], tmp_path)
    ).isEmpty()


def test_quality_stage_learns_from_labels_and_resume_rejects_changed_labels(
    spark, tmp_path, out, monkeypatch
):
    good_rows = [(doc_id, generate_text(170, doc_id), "a") for doc_id in range(30)]
    data_dir = write_tables(
        spark,
        [*good_rows, (30, generate_text(125, 30).replace(" ", " | "), "a")],
        tmp_path,
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.filter_quality(spark, docs_df, data_dir).count() == 31

    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [*[(doc_id, 1) for doc_id in range(31)], (30, 0), (None, 1)],
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", STAGES[:1])
    assert_rows_equal(
        corpus_pipeline.run_pipeline(spark, data_dir, out).select(
            "doc_id", "text", "source"
        ),
        good_rows,
    )

    labels_df.write.parquet(f"{data_dir}/labels.parquet", mode="append")
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_pipeline(spark, data_dir, out)
