"""Build a vocabulary of any size and encode texts as sequences of word ids.

Texts are processed in chunks of a few megabytes, each with its own dictionary of distinct words. Only those
dictionaries are aggregated and joined, so a word is shuffled once per chunk regardless of its frequency.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tilth.llm.arrays import (
    slice_batches,
    dictionary_encode_words,
    encode_varints,
    decode_varints,
)
from tilth.llm.corpus import empty_if_null
from tilth.operators.numbering import add_row_numbers
from tilth.sources.scratch import materialize

END_WORD = ""
CHUNK_BYTES = 8 * 2**20

_DOCUMENT_FIELDS = {
    "doc_ids": pa.list_(pa.int64()),
    "training": pa.list_(pa.bool_()),
    "lengths": pa.list_(pa.int64()),
}
_WORD_LIST_FIELDS = {"words": pa.list_(pa.string()), "counts": pa.list_(pa.int64())}
_SPLIT_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, **_WORD_LIST_FIELDS, "tokens": pa.binary()}
)
_ENCODED_SCHEMA = pa.schema(
    {"chunk": pa.int64(), **_DOCUMENT_FIELDS, "tokens": pa.binary()}
)


def split_texts(
    documents: DataFrame,
    is_training: Column,
    scratch_dir: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Materialize the documents as numbered chunks, each with its distinct ``words`` and their training ``counts``.

    Texts are lowercased (A-Z only), split on ASCII whitespace and terminated with ``END_WORD``.
    """

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", chunk_bytes):
            words, indices, lengths = dictionary_encode_words(
                pc.ascii_lower(batch["text"])
            )
            training_mask = np.repeat(
                batch["training"].to_numpy(zero_copy_only=False), lengths
            )
            counts = np.bincount(indices[training_mask], minlength=len(words))
            arrays = batch["doc_id"], batch["training"], lengths, words, counts
            list_columns = [
                pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
            ]
            yield pa.record_batch(
                [*list_columns, encode_varints(indices)], schema=_SPLIT_SCHEMA
            )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)),
        empty_if_null(),
    )
    chunks = texts.toDF("doc_id", "training", "text").mapInArrow(
        split_partition, from_arrow_schema(_SPLIT_SCHEMA)
    )
    return materialize(
        chunks.withColumn("chunk", F.monotonically_increasing_id()), scratch_dir
    )


def rank_words(chunks: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and a 1-based ``id`` assigned by descending frequency."""
    word_counts = (
        chunks.select(F.inline(F.arrays_zip("words", "counts")))
        .toDF("word", "count")
        .where("count > 0")
    )
    return add_row_numbers(
        word_counts.groupBy("word").agg(F.sum("count").alias("count")),
        [F.desc("count"), "word"],
        "id",
    )


def encode_chunks(chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each chunk's ``tokens`` to vocabulary ids, using 0 for out-of-vocabulary words."""

    def remap_tokens(chunk: pa.Table, id_mapping: pa.Table) -> pa.Table:
        indices, _ = decode_varints(chunk["tokens"].combine_chunks())
        ids = np.zeros(indices.max() + 1, np.int64)
        ids[id_mapping["index"].to_numpy()] = id_mapping["id"].to_numpy()
        return (
            chunk.drop_columns("tokens")
            .append_column("tokens", encode_varints(ids[indices]))
            .cast(_ENCODED_SCHEMA)
        )

    chunk_words = chunks.select(
        F.col("chunk").alias("home"), F.posexplode("words").alias("index", "word")
    )
    id_mapping = chunk_words.join(vocabulary, "word").select("home", "index", "id")
    cogrouped = (
        chunks.select(_ENCODED_SCHEMA.names)
        .groupBy("chunk")
        .cogroup(id_mapping.groupBy("home"))
    )
    return cogrouped.applyInArrow(remap_tokens, from_arrow_schema(_ENCODED_SCHEMA))


@dataclass(frozen=True)
class WordCounts:
    """Exact counts by word id, run-length encoded. Ids are ordered by frequency, so each distinct count is one run.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, so this fits in every task's memory.
    """

    last_ids: np.ndarray
    counts: np.ndarray

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.last_ids, ids)]

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(np.diff(self.last_ids) @ self.counts[1:])

    def words_above(self, threshold: float) -> int:
        """Return the number of words that occur more than ``threshold`` times. These words have the lowest ids."""
        return int(self.last_ids[np.count_nonzero(self.counts > threshold)])


def word_count_steps(vocabulary: DataFrame) -> list[list[int]]:
    """Return ``[last_id, count]`` for each run of ``WordCounts``, starting with the out-of-vocabulary entry."""
    runs = (
        vocabulary.groupBy("count")
        .agg(F.max("id").alias("id"))
        .select("id", "count")
        .collect()
    )
    return [[0, 0], *sorted(map(list, runs))]
