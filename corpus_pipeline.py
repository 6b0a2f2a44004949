"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and encode raw documents into token files.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tilth.llm.decontamination import remove_contaminated
from tilth.llm.mixing import mix_sources
from tilth.llm.quality import filter_by_quality
from tilth.llm.queries import (
    corpus_quality_rules,
    read_corpus_table,
    has_table,
    rotating_weights,
    write_and_verify_tokens,
)
from tilth.llm.simhash import drop_near_duplicates
from tilth.sources.files import create_json_atomically, exists, read_json
from tilth.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible texts, including null and empty ones.

    Rows are evaluated independently, against thresholds fitted to the input documents labelled as good, if any.
    """
    return filter_by_quality(docs, corpus_quality_rules(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Rows with no words are retained."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target size.

    A document may be dropped, truncated or included up to three times.
    """
    return mix_sources(docs, rotating_weights).as_documents()


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return a summary of their contents.

    Rows are written in ascending ID order, nulls first.
    """
    return write_and_verify_tokens(docs, out)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", encode),
]


def get_stage_path(spark: SparkSession, out: str, name: str) -> str:
    """Return a completed stage's directory under ``out``. It contains ``rows``, plus ``tokens`` for the last stage."""
    commit_marker = read_json(spark, f"{out}/{name}.json")
    return f"{out}/{commit_marker['folder']}"


def _register_run_inputs(spark: SparkSession, out: str, sf_dir: str) -> None:
    """Record or verify a hash of the input file paths in ``out``, so a run never resumes with different input files."""
    tables = [
        "documents",
        "benchmark",
        *(["labels"] if has_table(spark, sf_dir, "labels") else []),
    ]
    input_files = [
        file
        for name in tables
        for file in read_corpus_table(spark, sf_dir, name).inputFiles()
    ]
    fingerprint = {
        "files_sha256": sha256("\n".join(sorted(input_files)).encode()).hexdigest()
    }
    if not exists(spark, f"{out}/inputs.json"):
        create_json_atomically(spark, f"{out}/inputs.json", fingerprint)
    elif read_json(spark, f"{out}/inputs.json") != fingerprint:
        raise ValueError(
            f"{out} holds a run over other input files; choose a new folder"
        )


def run_pipeline(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpoint each result under ``out``, and return the final result.

    Each stage attempt writes to a new directory, which ``get_stage_path`` resolves once the stage is committed.
    Rerunning with the same input and ``out`` resumes after the last committed stage. Existing files in ``out`` are
    never overwritten or deleted.
    """
    out = out or new_scratch_path(spark, "pipeline")
    _register_run_inputs(spark, out, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not exists(spark, f"{out}/{name}.json"):
            attempt_dir = f"{name}-{uuid4().hex}"
            stage_kwargs = (
                {"out": f"{out}/{attempt_dir}/tokens"} if stage is encode else {}
            )
            stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
                f"{out}/{attempt_dir}/rows"
            )
            create_json_atomically(spark, f"{out}/{name}.json", {"folder": attempt_dir})
        docs = spark.read.parquet(f"{get_stage_path(spark, out, name)}/rows")
    return docs
