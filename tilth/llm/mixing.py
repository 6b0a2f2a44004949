"""Mix sources according to target weights, using fixed-size token blocks.

Each source's documents are concatenated and split into blocks. The number of blocks per source in each output shard is
sampled from a multinomial distribution. Each slot maps to a source and a sample index, a pseudorandom permutation maps
that to a block index, and a join on the block index fills the slot. Planning uses only token counts; text is shuffled
only when requested. Tokens are words delimited by ASCII whitespace.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.numeric import zero_if_null
from tilth.llm.arrays import lengths_to_offsets, splitmix64
from tilth.llm.corpus import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    select_once,
    words,
    wrap_documents,
)
from tilth.operators.joins import join_null_safe
from tilth.operators.windows import running_total
from tilth.sources.scratch import materialize

Weights = Mapping[str | None, float]

_SLOT_SCHEMA = (
    "shard int, slot long, source_no int, epoch int, block long, block_tokens long"
)


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    remaining = Fraction(total)
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def draw_shard_counts(block_counts: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Sample the number of blocks per shard and source, so that each source's total matches ``block_counts`` exactly.

    A shard's counts are multinomial, weighted by each source's remaining blocks. Any excess over those is resampled.
    """
    rng = np.random.default_rng(seed)
    remaining = block_counts.copy()
    counts = np.zeros((shards, len(block_counts)), np.int64)
    for shard in range(shards):
        free_slots = remaining.sum() // (shards - shard)
        while free_slots:
            sampled = np.minimum(
                rng.multinomial(free_slots, remaining / remaining.sum()), remaining
            )
            counts[shard] += sampled
            remaining = remaining - sampled
            free_slots = free_slots - sampled.sum()
    return counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Apply a keyed pseudorandom permutation to each index below its ``size``, without materializing the permutation.

    Uses a Feistel network with cycle walking (Black and Rogaway, 2002). Out-of-range indices are returned unchanged.
    """
    result = index.copy()
    pending = np.flatnonzero(index < size)
    while pending.size:
        half_bits = ((np.frexp(size[pending])[1] + 1) // 2).astype(np.uint64)
        value = result[pending].astype(np.uint64)
        mask = (1 << half_bits) - 1
        left, right = value >> half_bits, value & mask
        for round_no in range(4):
            left, right = (
                right,
                left ^ splitmix64(right ^ splitmix64(key[pending] + round_no)) & mask,
            )
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= size[pending]]
    return result


@dataclass(frozen=True)
class _MixSchedule:
    """The state a task needs to compute any slot: token counts and quotas per source, and block counts per shard."""

    sizes: np.ndarray
    quotas: np.ndarray
    counts: np.ndarray
    block_tokens: int
    seed: int

    def slots(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_sizes = self.counts.sum(axis=1)
        run_starts = lengths_to_offsets(self.counts.ravel())
        shard_starts = lengths_to_offsets(shard_sizes)
        prior_blocks = (self.counts.cumsum(axis=0) - self.counts).ravel()
        shard_seed, source_seed = splitmix64(2 * self.seed + np.arange(2))
        for batch in batches:
            global_slot = batch["id"].to_numpy()
            shard = np.searchsorted(shard_starts, global_slot, "right") - 1
            slot = global_slot - shard_starts[shard]
            position = shard_starts[shard] + permute(
                slot, shard_sizes[shard], splitmix64(shard) ^ shard_seed
            )
            run = np.searchsorted(run_starts, position, "right") - 1
            source = run % len(self.sizes)
            size = self.sizes[source]
            epoch, index = np.divmod(
                prior_blocks[run] + position - run_starts[run],
                -(-size // self.block_tokens),
            )
            # Permute only full blocks, so that a source's trailing partial block comes last in every epoch.
            key = splitmix64(splitmix64(source) ^ source_seed) ^ splitmix64(epoch)
            block = permute(index, size // self.block_tokens, key)
            remaining = (
                np.minimum(size, self.quotas[source] - epoch * size)
                - index * self.block_tokens
            )
            yield pa.record_batch(
                {
                    "shard": shard.astype(np.int32),
                    "slot": slot,
                    "source_no": source.astype(np.int32),
                    "epoch": epoch.astype(np.int32),
                    "block": block,
                    "block_tokens": np.minimum(remaining, self.block_tokens),
                }
            )


def _add_token_positions(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add ``position``, each document's global token offset when ordered by source and then pseudorandomly.

    The running sum is computed per range partition, so a large source is distributed across many tasks.
    """
    sort_cols = [
        "source",
        F.xxhash64(F.lit(seed), *IDENTITY_COLUMNS),
        *IDENTITY_COLUMNS,
    ]
    partitioned_df = materialize(
        sizes_df.repartitionByRange(*sort_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy("slice").agg(F.sum("size").alias("size"))
    # Safe to broadcast: there is one row per partition, so the size depends on the shuffle settings, not the data.
    offsets_df = F.broadcast(
        totals_df.select(
            "slice", (running_total("size", "slice") - F.col("size")).alias("before")
        )
    )
    preceding_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    position = F.col("before") + zero_if_null(F.sum("size").over(preceding_window))
    return partitioned_df.join(offsets_df, "slice").select(
        *sizes_df.columns, position.alias("position")
    )


def _split_into_blocks(positions_df: DataFrame, block_tokens: int) -> DataFrame:
    """Explode each document into one row per source block that it overlaps."""
    block_ids = F.expr(
        f"sequence(start div {block_tokens}, (start + size - 1) div {block_tokens})"
    )
    block_start = F.col("block") * block_tokens
    span_start = F.greatest("start", block_start)
    doc_end = F.col("start") + F.col("size")
    exploded_df = positions_df.filter("size > 0").withColumn(
        "block", F.explode(block_ids)
    )
    return exploded_df.select(
        *("source_no", "block", "position", *IDENTITY_COLUMNS),
        (span_start - block_start).alias("offset"),
        (span_start - F.col("start")).alias("first_token"),
        (doc_end - span_start).alias("available"),
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a weighted mixture of sources.

    ``placed`` has one row per input row. ``spans`` describes the contents of each ``shard`` and ``slot``: ``n_tokens``
    tokens of a document, starting at ``first_token``, placed at ``offset`` in the block during that source ``epoch``.
    """

    documents: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its sampled token count, including repeats."""
        sampled_df = self.spans.groupBy("position").agg(
            F.sum("n_tokens").alias("taken")
        )
        sampled_tokens = zero_if_null(F.when(F.col("size") > 0, F.col("taken"))).alias(
            "taken"
        )
        joined_df = self.placed.join(sampled_df, "position", "left")
        return joined_df.select(
            "doc_id", "size", "source_size", "target", sampled_tokens, "source"
        )

    def blocks(self) -> DataFrame:
        """Return one row per block, with its ``shard``, ``slot``, ``source`` and ``tokens``."""
        token_spans = F.transform(
            "spans", lambda span: span.withField("tokens", _span_tokens(span))
        )
        spans_df = self._with_text("position").select(
            "row.source", F.inline(token_spans)
        )
        sorted_spans = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
        return spans_df.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_spans["tokens"]).alias("tokens")
        )

    def as_documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per sampled document and epoch. Ids are preserved.

        Fully sampled documents are unchanged. For partially sampled ones, the text holds the sampled tokens with one
        line per block, and ``n_chars``, if present, is updated to the new text length.
        """
        sampled_tokens = F.aggregate(
            "spans.n_tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        text = F.array_join(
            F.transform("spans", lambda span: F.array_join(_span_tokens(span), " ")),
            "\n",
        )
        partial_row = F.col("row").withField("text", text)
        if "n_chars" in self.documents.columns:
            partial_row = partial_row.withField(
                "n_chars",
                F.length(text).cast(self.documents.schema["n_chars"].dataType),
            )
        row = F.when(sampled_tokens == F.size("words"), F.col("row")).otherwise(
            partial_row
        )
        return select_once(
            self._with_text("position", "epoch"), row.alias("row")
        ).select("row.*")

    def _with_text(self, *group_cols: str) -> DataFrame:
        """Group each document's spans and join its ``row`` and ``words``. Group size is bounded by document length."""
        span = F.struct("first_token", "n_tokens", "shard", "slot", "offset")
        key = F.struct(*IDENTITY_COLUMNS).alias("key")
        spans_df = self.spans.groupBy(key, *group_cols).agg(
            F.array_sort(F.collect_list(span)).alias("spans")
        )
        row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        deduped_df = (
            wrap_documents(self.documents, "source")
            .select(key, "row")
            .withColumn("copy", row_num)
            .filter("copy = 1")
        )
        return select_once(
            deduped_df.join(spans_df, "key"),
            "row",
            "spans",
            words("row.text").alias("words"),
        )


def _span_tokens(span: Column) -> Column:
    return F.slice(
        "words", span["first_token"].cast("int") + 1, span["n_tokens"].cast("int")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    shards: int = 24,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the total token count, allocated across ``source`` values by weight.

    ``weights`` may be a callable, which receives the sources sorted by code point with null last. Each source meets its
    token target exactly, and no token is sampled more than ``max_epochs`` times. Partial blocks occur only at the end
    of a source or of its quota. The plan is deterministic given the rows and seed, and holds one count per shard and
    source.

    A null source is treated as a separate source, and sources without a weight are not sampled. Null and empty texts
    have no tokens and are never sampled; long texts span multiple blocks. Null ids, duplicate ids and duplicate rows
    are treated as ordinary documents, except that rows with the same id, text and source take their other columns from
    one of those rows. Empty input produces an empty mixture.
    """
    spark = documents.sparkSession
    source = F.col("source").cast("string").alias("source")
    sizes_df = materialize(
        documents.select(
            *build_identity_columns("source"),
            source,
            F.size(words()).cast("long").alias("size"),
        )
    )
    tokens_by_source = dict(sizes_df.groupBy("source").agg(F.sum("size")).collect())
    if callable(weights):
        weights = weights(
            sorted(tokens_by_source, key=lambda name: (name is None, name))
        )

    source_names = sorted(tokens_by_source, key=lambda name: (name is not None, name))
    source_sizes = np.array([tokens_by_source[name] for name in source_names], np.int64)
    token_budget = share * source_sizes.sum()
    targets = capped_targets(
        source_sizes.tolist(),
        [weights.get(name, 0) for name in source_names],
        token_budget,
        max_epochs,
    )
    quotas = np.array([round(target) for target in targets], np.int64)
    full_epochs, remainder = np.divmod(quotas, np.maximum(source_sizes, 1))
    block_counts = full_epochs * -(-source_sizes // block_tokens) - (
        -remainder // block_tokens
    )
    schedule = _MixSchedule(
        source_sizes,
        quotas,
        draw_shard_counts(block_counts, shards, seed),
        block_tokens,
        seed,
    )

    source_table = pa.table(
        {
            "source": pa.array(source_names, pa.string()),
            "source_no": np.arange(len(source_names), dtype=np.int32),
            "source_size": source_sizes,
            "source_start": lengths_to_offsets(source_sizes)[:-1],
            "target": np.array(targets, np.float64),
        }
    )
    positions_df = join_null_safe(
        _add_token_positions(sizes_df, seed),
        spark.createDataFrame(source_table),
        ["source"],
    )
    positions_df = materialize(
        positions_df.withColumn("start", F.col("position") - F.col("source_start"))
    )
    slots_df = spark.range(int(block_counts.sum())).mapInArrow(
        schedule.slots, _SLOT_SCHEMA
    )
    n_tokens = F.least("available", F.col("block_tokens") - F.col("offset"))
    spans_df = slots_df.join(
        _split_into_blocks(positions_df, block_tokens), ["source_no", "block"]
    ).withColumn("n_tokens", n_tokens)
    return Mixture(
        documents, positions_df, spans_df.filter("n_tokens > 0").drop("available")
    )
