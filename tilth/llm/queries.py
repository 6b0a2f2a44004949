"""Queries that run each operator with production settings on a directory of Parquet tables and return auditable results.

Queries that write files use a new directory under ``spark.checkpoint.dir`` unless ``output_path`` is given.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.corpus import empty_if_null
from tilth.llm.decontamination import build_contamination_report, find_matches
from tilth.llm.extraction import extract_main_text, fit_weights, label_marked_pages
from tilth.llm.language_model import train_and_score
from tilth.llm.mixing import Weights, mix_sources
from tilth.llm.quality import DEFAULT_RULES, QualityRules, assess_quality, fit_bands
from tilth.llm.sharding import write_shards
from tilth.llm.simhash import near_duplicate_groups
from tilth.llm.token_files import read_token_files, write_token_files
from tilth.llm.tokenizing import load_tokenizer
from tilth.operators.joins import broadcast_if_small
from tilth.sources.files import exists
from tilth.sources.scratch import new_scratch_path

SHARDS = 24
RECORD_HEADER_BYTES = 8
PROXIMITY_SLOP = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FOLDS, HELD_OUT_FOLD = 7, 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/NAME.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional corpus table exists in ``data_dir``."""
    return exists(spark, f"{data_dir}/{name}.parquet")


def balanced_shards(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents to 24 shards of equal byte size, and return each document's shard and slot.

    Documents are sorted by text hash, so duplicate texts share a shard unless balancing requires a split between them.
    """
    size = (F.octet_length(empty_if_null()) + RECORD_HEADER_BYTES).cast("long")
    documents = read_corpus_table(spark, data_dir, "documents")
    sort_cols = [F.xxhash64(empty_if_null()), "doc_id"]
    return write_shards(
        documents,
        output_path or new_scratch_path(spark, "shards"),
        sort_cols,
        size,
        SHARDS,
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(empty_if_null().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def rotating_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture using ``rotating_weights``, and count the words sampled from each document."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), rotating_weights
    ).usage()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and matching items. Only exact matches count as contamination."""
    documents = read_corpus_table(spark, data_dir, "documents")
    matches_df = find_matches(
        documents, read_corpus_table(spark, data_dir, "benchmark"), slop=PROXIMITY_SLOP
    )
    return build_contamination_report(documents, matches_df).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def write_and_verify_tokens(
    documents: DataFrame, output_path: str | None = None
) -> DataFrame:
    """Write documents to token files, read them back, and return each document's offset, token count and checksum."""
    spark = documents.sparkSession
    output_path = output_path or new_scratch_path(spark, "tokens")
    write_token_files(
        documents,
        output_path,
        load_tokenizer(TOKENIZER_FILE),
        END_ID,
        word_by_word=True,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_output(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to token files, and return a per-document summary of their contents."""
    return write_and_verify_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_path
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Train a trigram model on six of seven folds, and score all documents."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    documents = read_corpus_table(spark, data_dir, "documents")
    return train_and_score(
        documents,
        fold != HELD_OUT_FOLD,
        output_path or new_scratch_path(spark, "model"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def corpus_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Return quality rules with bands fitted to the documents whose ``labels`` all have ``quality`` 1.

    If there is no ``labels`` table, fall back to the wide default bands for general prose.
    """
    if not has_table(spark, data_dir, "labels"):
        return DEFAULT_RULES
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    trusted_ids_df = broadcast_if_small(
        labels_df.filter(F.col("quality") == 1).select("doc_id")
    )
    return fit_bands(
        read_corpus_table(spark, data_dir, "documents").join(
            trusted_ids_df, "doc_id", "left_semi"
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it passes ``corpus_quality_rules``."""
    return assess_quality(
        read_corpus_table(spark, data_dir, "documents"),
        corpus_quality_rules(spark, data_dir),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on a sample of the pages with explicit article markup."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    extracted_df = extract_main_text(
        pages_df, fit_weights(label_marked_pages(pages_df))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
