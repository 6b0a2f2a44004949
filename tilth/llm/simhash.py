"""Near-duplicate detection by SimHash (Charikar, 2002) and pigeonhole blocks (Manku, Jain and Das Sarma, 2007).

Two fingerprints that differ in at most ``k`` bits match on at least one of any ``k + 1`` blocks. Distinct fingerprints
are therefore bucketed by each block, and the Hamming distance is verified within each bucket. Oversized buckets are
split recursively by the same rule, using the bits in which their members still differ. This bounds the bucket size
without missing any near-duplicate pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import slice_batches
from tilth.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tilth.llm.corpus import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    empty_if_null,
    without,
    wrap_documents,
)
from tilth.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    join_null_safe,
    lookup_join,
    materialize_with_size,
)
from tilth.operators.rows import union_by_name
from tilth.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET = 4096
SEED = 42

_HASHES_PER_STEP = 2**15
_MEMBERS_PER_SLICE = 2**18


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the space-joined shingles, after lowercasing A-Z.
    A text shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_simhash(text.as_py(), shingle_words) for text in texts
                ),
                "<i8",
            )
        )

    return simhash(empty_if_null().cast("binary"))


def _block_masks(bits: Column, num_blocks: int) -> list[Column]:
    """Return one bitmask per block, assigning the set bits to blocks round-robin."""
    all_bits = F.expr("transform(sequence(0, 63), at -> shiftleft(1L, at))")
    set_bits = F.filter(all_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(block: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        ).alias(f"mask_{block}")

    return [build_mask(block) for block in range(num_blocks)]


def _split_buckets(members: DataFrame, masks: list[Column]) -> DataFrame:
    """Assign each bucket member to one sub-bucket per block. Bucket hash collisions only add extra candidates."""
    sub_buckets = [
        F.xxhash64("bucket", mask, F.col("fingerprint").bitwiseAND(mask))
        for mask in masks
    ]
    return members.select(
        "fingerprint", F.explode(F.array(*sub_buckets)).alias("bucket")
    )


def _bounded_buckets(
    fingerprints: DataFrame, num_blocks: int, max_bucket_size: int
) -> DataFrame:
    """Build buckets of at most ``max_bucket_size`` ``members``, such that every near-duplicate pair shares a bucket."""
    initial_masks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ],
        np.uint64,
    )
    members = _split_buckets(
        fingerprints.withColumn("bucket", F.lit(0)),
        [F.lit(mask) for mask in initial_masks.view(np.int64)],
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bounded_dfs = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(F.col("size") > max_bucket_size)
        split_masks, size_bytes = materialize_with_size(
            oversized.select("bucket", *_block_masks(F.col("varying"), num_blocks))
        )
        if size_bytes == 0:
            return (
                union_by_name([*bounded_dfs, members])
                .groupBy("bucket")
                .agg(F.collect_list("fingerprint").alias("members"))
            )
        if size_bytes <= MAX_BROADCAST_BYTES:
            split_masks = F.broadcast(split_masks)
        bounded_dfs.append(members.join(split_masks, "bucket", "left_anti"))
        members = materialize(
            _split_buckets(
                members.join(split_masks, "bucket"),
                [F.col(name) for name in split_masks.columns[1:]],
            )
        )


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit a spanning forest of the matches instead of every pair."""
    for batch in slice_batches(batches, "members", _MEMBERS_PER_SLICE):
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        union_find = UnionFind(members)
        bits = members.view(np.uint64)
        indices = np.arange(len(members))
        remaining_in_bucket = np.repeat(np.cumsum(sizes), sizes) - indices - 1
        for offset in range(1, sizes.max()):
            indices = indices[remaining_in_bucket[indices] >= offset]
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
            ]
            union_find.unite(matches, matches + offset)
        yield union_find.links()


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Map each ``fingerprint`` that is connected to a smaller one to its ``root``, the smallest in its component.

    The input must be a materialized table of distinct fingerprints.
    """
    if max_bucket_size < 2**max_distance:
        raise ValueError(
            f"a bucket must hold {2**max_distance} fingerprints, as that many can all be close"
        )
    buckets = _bounded_buckets(
        fingerprints.select("fingerprint"), max_distance + 1, max_bucket_size
    )
    edges = (
        buckets.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(partial(_verify_candidates, max_distance), EDGE_SCHEMA)
    )
    return connected_components(edges).toDF("fingerprint", "root")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's identity columns and fingerprint, with the size and first document of its component.

    The component columns are null for singletons.
    """
    fingerprints = materialize(
        documents.select(
            *build_identity_columns(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    order_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *IDENTITY_COLUMNS)
    groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(order_key).alias("first"), F.count("*").alias("size")
        )
    )
    with_roots = groups.join(
        link_fingerprints(groups, max_distance), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("component_size")
    )
    duplicate_components = components.filter("component_size > 1").selectExpr(
        "root",
        "component_size",
        "first.doc_id AS first_id",
        "first.content AS first_content",
    )
    membership = lookup_join(
        with_roots.select("fingerprint", "root"), duplicate_components, ["root"]
    ).filter("component_size > 1")
    return lookup_join(fingerprints, membership.drop("root"), ["fingerprint"])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each connected component is
    identified by its smallest id, or by null if all its ids are null.

    Null, empty and blank texts have fingerprint zero and are linked like any other text. Long texts are not truncated.
    Duplicate rows are preserved, and sharing an id does not link documents. Other columns are ignored. Empty input
    produces empty output.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id",
        "fingerprint",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of the text. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    duplicates = _assign_components(documents, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (
        F.col("content") == F.col("first_content")
    )
    key_counts = duplicates.groupBy(*IDENTITY_COLUMNS).agg(
        F.every(is_first).alias("is_first"), F.count("*").alias("copies")
    )
    keys_to_drop = materialize(key_counts.filter("NOT is_first OR copies > 1"))
    retained_df = without(documents, keys_to_drop)
    keys_to_restore = keys_to_drop.filter("is_first").select(*IDENTITY_COLUMNS)
    if keys_to_restore.isEmpty():
        return retained_df
    exact_duplicates = join_null_safe(
        wrap_documents(documents),
        broadcast_if_small(keys_to_restore),
        IDENTITY_COLUMNS,
        "left_semi",
    )
    return retained_df.union(
        exact_duplicates.dropDuplicates(list(IDENTITY_COLUMNS)).select("row.*")
    )
