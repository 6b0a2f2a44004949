"""Read and write token ids as entropy-coded binary files, in document order.

A dataset is a directory with two entries. ``table.json`` is the frequency table, computed over all documents and shared
by all blocks. ``blocks`` holds the blocks in uncompressed Parquet files whose names and rows follow document order;
using Parquet lets Spark commit them safely on any storage backend. Each block lists its documents and their offsets,
and can be decoded independently. See ``tilth.llm.rans`` for the stream and checkpoint formats.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tilth.llm.arrays import slice_batches, lengths_to_offsets, with_memory_release
from tilth.llm.rans import Checkpoint, RansCoder, scale_frequencies
from tilth.llm.sharding import WORK_TOLERANCE, find_ranges, shuffle_partitions, sort_key
from tilth.llm.tokenizing import tokenize
from tilth.sources.files import exists, read_json, write_json
from tilth.sources.scratch import materialize, workspace

BLOCK_TOKENS = 2**20

_SLICE_BYTES = 2**21

_CHECKPOINT_TYPE = pa.struct(
    {
        "states": pa.binary(),
        "word": pa.int64(),
        "n_tokens": pa.int64(),
        "crc32": pa.int64(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "checkpoints": pa.list_(_CHECKPOINT_TYPE),
        "stream": pa.binary(),
    }
)


def _count_token_ids(
    tokenized: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Partitions are pre-aggregated, and the driver collects one row per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            counts += np.bincount(
                np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type),
                minlength=vocab_size,
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_blocks(
    frequencies: np.ndarray,
    starts: list[int],
    id_type: np.dtype,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode one sorted range partition into blocks. ``starts`` holds the global token offset of each range."""

    def iter_documents_with_offsets() -> Iterator[tuple[int, int | None, np.ndarray]]:
        local_offset = 0
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], id_type)
                yield starts[row["range"]] + local_offset, row["doc_id"], ids
                local_offset += len(ids)

    coder = RansCoder(frequencies)
    for _, block_docs in groupby(
        iter_documents_with_offsets(), lambda doc: doc[0] // block_tokens
    ):
        offsets, doc_ids, ids = zip(*block_docs)
        stream, checkpoints = coder.encode(np.concatenate(ids))
        block = [
            offsets[0],
            doc_ids,
            [len(tokens) for tokens in ids],
            [ckpt._asdict() for ckpt in checkpoints],
            stream,
        ]
        yield pa.record_batch([[value] for value in block], schema=_BLOCK_SCHEMA)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    word_by_word: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text without adding special tokens, append ``end_id``, and write a dataset sorted by ``doc_id``.

    ``word_by_word`` enables the fast path of ``tokenize`` for tokenizers that support it. If ``path`` already holds a
    complete or partial dataset, it is left unchanged and ``FileExistsError`` is raised.

    Null and empty texts produce only the end id. Documents are never split across blocks, so a very long one makes its
    block exceed ``block_tokens``. Null ids sort first, ties are broken by a hash of the tokens, and duplicate rows are
    preserved. Other columns are ignored. Empty input produces a dataset with no blocks.
    """
    spark = documents.sparkSession
    vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
    if exists(spark, f"{path}/blocks"):
        raise FileExistsError(f"{path} already holds token files")
    id_type = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    tokenized = tokenize(documents, tokenizer, end_id, id_type, word_by_word)
    with workspace(spark) as scratch_dir:
        key = sort_key("doc_id", F.xxhash64("ids"))
        token_count = (F.length("ids") / id_type.itemsize).cast("long")
        staged_df = materialize(
            tokenized.withColumns({"key": key, "size": token_count}), scratch_dir
        )
        frequencies = scale_frequencies(
            _count_token_ids(staged_df, id_type, vocab_size)
        )
        ranges = find_ranges(
            staged_df, [WORK_TOLERANCE] * (shuffle_partitions(staged_df) - 1)
        )
        encode_partition = partial(
            _encode_blocks,
            frequencies,
            [start.size for start in ranges.starts],
            id_type,
            block_tokens,
        )
        sorted_df = ranges.exchange(staged_df).select("range", "doc_id", "ids")
        blocks = sorted_df.mapInArrow(
            with_memory_release(encode_partition), from_arrow_schema(_BLOCK_SCHEMA)
        )
        blocks.write.parquet(f"{path}/blocks", compression="none")
    # Write the frequency table last so that a partially written dataset can't be read.
    write_json(
        spark,
        f"{path}/table.json",
        {"end_id": end_id, "frequencies": frequencies.tolist()},
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset, decoding its blocks in parallel. A corrupt block fails the Spark action.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    frequencies = np.array(read_json(spark, f"{path}/table.json")["frequencies"])

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for batch in slice_batches(batches, "stream", _SLICE_BYTES):
            for block in batch.to_pylist():
                ids = np.concatenate(
                    [
                        coder.decode(block["stream"], Checkpoint(**ckpt))
                        for ckpt in block["checkpoints"]
                    ]
                )
                offsets = lengths_to_offsets(block["lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "start": block["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [
                            ids[start:end].tobytes() for start, end in pairwise(offsets)
                        ],
                    }
                )

    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{path}/blocks"
    )
    return blocks.mapInArrow(
        with_memory_release(decode_partition),
        "doc_id long, start long, n_tokens long, ids binary",
    )
