"""Train an n-gram language model on a corpus of any size and score documents with it.

The model is a directory containing the ``vocabulary``, a ``model.json`` metadata file, and one Elias-Fano trie per
shard under ``tries``. No n-grams are pruned, so the model is too large for a single executor. Instead, each chunk of
documents sends its distinct n-grams to their shards, batched as one message per shard, and receives one-byte codes in
response. N-grams are partitioned by their first word. To avoid skew, those that start with a hot (very frequent) word
or phrase are distributed across all shards by the word that follows it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict
from functools import partial
from itertools import pairwise
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import (
    slice_batches,
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    encode_varints,
    decode_varints,
)
from tilth.llm.hot_contexts import HotContexts
from tilth.llm.ngram_trie import (
    PROBABILITIES,
    Smoothing,
    Trie,
    build_trie,
    unseen_codes,
)
from tilth.llm.vocabulary import (
    CHUNK_BYTES,
    END_WORD,
    WordCounts,
    word_count_steps,
    encode_chunks,
    rank_words,
    split_texts,
)
from tilth.sources.files import qualify_path, read_json, write_json
from tilth.sources.scratch import materialize, workspace

TOKENS_PER_SHARD = 1_000_000
DEFAULT_SMOOTHING = Smoothing()

_LOOKUP_BYTES = 2**17

_MESSAGE_SCHEMA = "home long, shard long, payload binary"
_SHARD_STATS_SCHEMA = "shard long, contexts array<int>, followers array<long>"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _rank_unique_tuples(
    components: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index for each distinct tuple, in ascending tuple order, and the dense rank of every tuple.

    The tuples are passed as one array per component.
    """
    key = np.zeros(1, np.int64)
    for component in components:
        base = int(component.max()) + 1
        if (int(key.max()) + 1) * base >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * base + component
    ranks = np.unique(key, return_inverse=True)[1]
    unique_indices = np.empty(ranks.max() + 1, np.int64)
    unique_indices[ranks] = np.arange(len(ranks))
    return unique_indices, ranks


def _find_run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of consecutive equal keys."""
    return np.flatnonzero(np.diff(keys, prepend=-1, append=-1))


def _iter_token_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, Any], np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            yield row.drop_columns("tokens").to_pylist()[0], decode_varints(
                row["tokens"]
            )[0]


def _encode_messages(
    chunk_id: int, shards: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Encode records, sorted by shard and first word, as one message per shard. First words are delta-encoded."""
    bounds = _find_run_bounds(shards)
    deltas = np.diff(records[0], prepend=0)
    starts = bounds[:-1]
    deltas[starts] = records[0, starts]
    payloads = encode_varints(
        np.stack([deltas, *records[1:]], axis=1).ravel(), bounds * len(records)
    )
    return pa.record_batch(
        {
            "home": np.full(len(starts), chunk_id),
            "shard": shards[starts],
            "payload": payloads,
        }
    )


def _decode_messages(
    payloads: pa.Array, num_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages and return their records, with one row per field, and the record offsets of each message."""
    values, bounds = decode_varints(payloads)
    records = values.reshape(-1, num_fields).T.copy()
    bounds = bounds // num_fields
    prefix_sums = lengths_to_offsets(records[0])
    records[0] = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return records, bounds


class _ModelMetadata:
    """The model state shipped to tasks: everything except the vocabulary and the contents of the tries."""

    def __init__(self, folder: str, metadata: dict[str, Any]) -> None:
        self.folder = folder
        self.order = metadata["order"]
        self.end = metadata["end_id"]
        self.smoothing = Smoothing(**metadata["smoothing"])
        self.counts = WordCounts(*np.array(metadata["count_steps"]).T)
        self.shards = self.counts.tokens // metadata["tokens_per_shard"] + 1
        self.empty_shards = set(metadata.get("empty_shards", ()))
        phrases = metadata.get("hot_phrases", ())
        followers = metadata.get("hot_followers", ())
        self.hot = HotContexts(
            self.counts,
            metadata["tokens_per_shard"],
            self.smoothing,
            phrases,
            followers,
        )

    def _locate(self, shard: int) -> tuple[FileSystem, str]:
        uri = f"{self.folder}/tries/{shard}"
        if uri.startswith("file:"):
            return LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
        return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def _open(self, shard: int) -> Trie | None:
        """Load a shard's trie. It is memory-mapped on a local filesystem and read in full from any other store."""
        if shard in self.empty_shards:
            return None
        fs, path = self._locate(shard)
        with fs.open_input_file(path) as file:
            return Trie(np.frombuffer(file.read_buffer(), np.uint8))

    def _grams(self, tokens: np.ndarray) -> np.ndarray:
        """Return, for each token, the n-gram that has it in second position.

        The end token also serves as a document's start token and as right padding.
        """
        rows = [np.roll(tokens, 1), tokens]
        for shift in range(1, self.order - 1):
            rows.append(
                np.where(rows[-1] == self.end, self.end, np.roll(tokens, -shift))
            )
        return np.stack(rows)

    def _shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        return (self.hot.route(ngrams) % self.shards).astype(np.int64)

    def _training_grams(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for chunk, tokens in _iter_token_chunks(batches):
            if any(chunk["training"]):
                yield chunk["chunk"], self._grams(
                    tokens[np.repeat(chunk["training"], chunk["lengths"])]
                )

    def count_phrases(
        self, length: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the candidate hot phrases of the given length in each chunk."""
        for _, ngrams in self._training_grams(batches):
            keys, counts = self.hot.candidates(ngrams, length)
            yield pa.record_batch({"key": keys, "count": counts})

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each chunk's distinct training n-grams and their counts, as one message per shard."""
        for chunk_id, ngrams in self._training_grams(batches):
            shards = self._shard_of(ngrams)
            unique_indices, ranks = _rank_unique_tuples([shards, *ngrams])
            yield _encode_messages(
                chunk_id,
                shards[unique_indices],
                np.vstack([ngrams[:, unique_indices], np.bincount(ranks)]),
            )

    def build(self, messages: pa.Table) -> pa.Table:
        """Build and write one shard's trie, and return the shard's statistics.

        Retries are safe: the file is renamed into place only once complete, and every attempt writes the same bytes.
        """
        records, _ = _decode_messages(
            messages["payload"].combine_chunks(), self.order + 1
        )
        unique_indices, ranks = _rank_unique_tuples(records[:-1])
        ngrams = records[:-1, unique_indices]
        counts = np.bincount(ranks, records[-1])
        shard = messages["shard"][0].as_py()
        fs, path = self._locate(shard)
        if fs.get_file_info(path).type == FileType.NotFound:
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(temp_path := f"{path}-{uuid4().hex}") as file:
                file.write(
                    build_trie(
                        ngrams,
                        counts,
                        self.hot.counts[self.hot.numbers(ngrams)],
                        self.smoothing,
                    )
                )
            fs.move(temp_path, path)

        contexts, followers = self.hot.followers_in(ngrams)
        return pa.table(
            {"shard": [shard], "contexts": [contexts], "followers": [followers]}
        )

    def ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each chunk's distinct n-grams, as one lookup request per shard."""
        for chunk, tokens in _iter_token_chunks(batches):
            ngrams = self._grams(tokens)
            shards = self._shard_of(ngrams)
            unique_indices, _ = _rank_unique_tuples([shards, *ngrams])
            yield _encode_messages(
                chunk["chunk"], shards[unique_indices], ngrams[:, unique_indices]
            )

    def answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Respond to lookup requests, which are sorted by shard, with the codes of their n-grams."""
        current_shard = trie = None
        for batch in slice_batches(batches, "payload", _LOOKUP_BYTES):
            shards = batch["shard"].to_numpy()
            for start, end in pairwise(_find_run_bounds(shards)):
                if shards[start] != current_shard:
                    current_shard = shards[start]
                    trie = self._open(int(shards[start]))
                requests = batch.slice(start, end - start)
                ngrams, bounds = _decode_messages(requests["payload"], self.order)
                codes = (
                    trie.look_up(ngrams) if trie else unseen_codes(*ngrams.shape)
                ).T
                responses = to_binary_array(codes.ravel(), bounds * codes[0].size)
                yield requests.drop_columns("payload").append_column(
                    "payload", responses
                )

    def _codes(self, tokens: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the response codes in token order. Responses preserve request order, so they can omit the n-grams."""
        ngrams = self._grams(tokens)
        _, ranks = _rank_unique_tuples([self._shard_of(ngrams), *ngrams])
        flat_codes, _ = from_binary_array(
            responses.sort_by("shard")["payload"].combine_chunks()
        )
        codes = flat_codes.reshape(-1, 2, self.order - 1).take(ranks, axis=0).T
        self.hot.correct(ngrams, codes)
        return codes

    def score(self, chunks: pa.Table, responses: pa.Table) -> pa.Table:
        """Interpolate token probabilities from the shortest context to the longest, and sum their logs per document."""
        [(chunk, tokens)] = _iter_token_chunks(chunks.to_batches())
        lengths = np.array(chunk["lengths"])
        codes = self._codes(tokens, responses)
        starts = lengths_to_offsets(lengths)[:-1]
        counts = self.counts[tokens]
        total_tokens = self.counts.tokens
        vocab_size = self.counts.words_above(0)
        probability = self.smoothing.share(
            counts, total_tokens
        ) + self.smoothing.backoff(vocab_size, total_tokens) / (vocab_size + 1)
        positions = np.arange(len(tokens)) - np.repeat(starts, lengths)
        for shift, level_codes in enumerate(codes):
            backoff, discounted_prob = PROBABILITIES[
                np.roll(level_codes, shift, axis=1)
            ]
            probability = np.where(
                positions >= shift,
                np.minimum(discounted_prob + backoff * probability, 1),
                probability,
            )
        return pa.table(
            {
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "held_out": ~np.array(chunk["training"]),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(lengths), total_tokens),
                "base_score": np.add.reduceat(
                    np.log10((counts + 1) / (total_tokens + vocab_size + 1)), starts
                ),
                "score": np.add.reduceat(np.log10(probability), starts),
            }
        )


def _find_hot_phrases(
    encoded_df: DataFrame, path: str, metadata: dict[str, Any]
) -> list[list[int]]:
    """Return the key and exact count of every hot phrase. Each pass extends the previous pass's phrases by one word."""
    phrases: list[list[int]] = []
    for length in range(2, metadata["order"]):
        model = _ModelMetadata(path, metadata | {"hot_phrases": phrases})
        counts_df = encoded_df.drop("doc_ids").mapInArrow(
            partial(model.count_phrases, length), "key long, count long"
        )
        totals_df = counts_df.groupBy("key").agg(F.sum("count").alias("count"))
        phrases += sorted(
            map(
                list,
                totals_df.filter(F.col("count") > model.hot.phrase_limit).collect(),
            )
        )
    return phrases


def _train(encoded_df: DataFrame, path: str, metadata: dict[str, Any]) -> None:
    """Build the tries, then finalize the model by writing its metadata file."""
    spark = encoded_df.sparkSession
    metadata = metadata | {"hot_phrases": _find_hot_phrases(encoded_df, path, metadata)}
    model = _ModelMetadata(qualify_path(spark, path), metadata)

    def build_shard(messages: pa.Table) -> pa.Table:
        return model.build(messages)

    messages_by_shard = (
        encoded_df.drop("doc_ids")
        .mapInArrow(model.count, _MESSAGE_SCHEMA)
        .groupBy("shard")
    )
    shard_stats_df = materialize(
        messages_by_shard.applyInArrow(build_shard, _SHARD_STATS_SCHEMA)
    )
    followers_df = (
        shard_stats_df.select(F.inline(F.arrays_zip("contexts", "followers")))
        .groupBy("contexts")
        .sum("followers")
    )
    training_stats = {
        "empty_shards": [
            shard
            for (shard,) in spark.range(model.shards)
            .subtract(shard_stats_df.select("shard"))
            .collect()
        ],
        "hot_followers": sorted(map(list, followers_df.collect())),
    }
    write_json(spark, f"{path}/model.json", metadata | training_stats)


def _score(encoded_df: DataFrame, path: str, folder: str) -> DataFrame:
    spark = encoded_df.sparkSession
    model = _ModelMetadata(
        qualify_path(spark, path), read_json(spark, f"{path}/model.json")
    )

    def score_chunk(chunks: pa.Table, responses: pa.Table) -> pa.Table:
        return model.score(chunks, responses)

    requests_df = encoded_df.select("chunk", "tokens").mapInArrow(
        model.ask, _MESSAGE_SCHEMA
    )
    # Any task can open any shard, so Spark is free to split a skewed shard's requests across partitions.
    responses_df = (
        requests_df.hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(model.answer, _MESSAGE_SCHEMA)
    )
    cogrouped = encoded_df.groupBy("chunk").cogroup(
        materialize(responses_df, folder).groupBy("home")
    )
    return materialize(cogrouped.applyInArrow(score_chunk, _SCORE_SCHEMA))


def train_and_score(
    documents: DataFrame,
    training: Column,
    path: str,
    order: int = 3,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train a new model on the rows where ``training`` is true, save it to ``path``, and score all rows with it.

    Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token. The result has one
    row per input row, with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (the number of those tokens seen in
    training), ``train_tokens`` (the size of the training corpus), and two log10 probabilities: ``score`` from the
    model, and ``base_score`` from an add-one smoothed unigram baseline. Out-of-vocabulary words share one additional
    vocabulary entry.

    A task needs about 200 bytes of memory per token in a shard and 30 per byte in a chunk. Neither ``tokens_per_shard``
    nor ``chunk_bytes`` affects the scores. For a large corpus, raise both as far as memory allows to reduce the number
    of files and messages.

    Null and empty texts consist of the end token only, and a very long text gets its own chunk. Rows where ``training``
    is null are held out. IDs may be null or duplicated, and duplicate rows are each counted and scored. Other columns
    are ignored. If there are no training rows, every score is 0. Empty input produces an empty result.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = documents.sparkSession
    with workspace(spark) as folder:
        with workspace(spark) as staging_folder:
            chunks = split_texts(documents, training, staging_folder, chunk_bytes)
            rank_words(chunks).write.parquet(f"{path}/vocabulary", compression="zstd")
            vocabulary_df = spark.read.parquet(f"{path}/vocabulary")
            encoded_df = materialize(encode_chunks(chunks, vocabulary_df), folder)
        end_token_row = vocabulary_df.filter(F.col("word") == END_WORD).first()
        metadata = {
            "order": order,
            "smoothing": asdict(smoothing),
            "tokens_per_shard": tokens_per_shard,
            "end_id": end_token_row.id if end_token_row else 0,
            "count_steps": word_count_steps(vocabulary_df),
        }
        _train(encoded_df, path, metadata)
        return _score(encoded_df, path, folder)


def score_documents(
    documents: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Score documents with a saved model. The output matches that of ``train_and_score`` for held-out rows."""
    spark = documents.sparkSession
    with workspace(spark) as folder:
        chunks = split_texts(documents, F.lit(False), folder, chunk_bytes)
        encoded_df = materialize(
            encode_chunks(chunks, spark.read.parquet(f"{path}/vocabulary")), folder
        )
        return _score(encoded_df, path, folder)
