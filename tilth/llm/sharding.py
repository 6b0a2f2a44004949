"""Write shards of equal byte size using histogram sort (Kalé and Krishnan, 1993).

Sample-based range partitioning balances row counts only approximately, and varies between runs. Instead, each partition
counts the exact bytes below a set of candidate split keys (probes), which are refined until they are within tolerance
of their targets. The rows are then shuffled once. The counts also give the number of rows and bytes before each range,
so row positions need no second pass.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName, column
from tilth.functions.numeric import zero_if_null
from tilth.sources.scratch import materialize, workspace
from tilth.sources.tables import write_parquet

PROBES_PER_INTERVAL = 32

# Tolerance for boundaries that only balance work across tasks, as a fraction of one range.
WORK_TOLERANCE = 0.1


class Boundary(NamedTuple):
    """A split key as an integer, with the exact total size and count of the rows that have a smaller key."""

    key: int
    size: int
    rows: int


def sort_key(*cols: ColumnOrName) -> Column:
    """Encode integer columns as one fixed-width, order-preserving binary key, with nulls first."""

    def encode_hex(col: Column) -> Column:
        unsigned = F.lpad(F.hex(col.cast("long").bitwiseXOR(-(2**63))), 16, "0")
        return F.coalesce(F.concat(F.lit("01"), unsigned), F.lit("00" * 9))

    return F.unhex(F.concat(*[encode_hex(column(col)) for col in cols]))


def _probe_rank(key: Column, probes: Sequence[int], width: int) -> Column:
    """Count the sorted probes less than or equal to ``key``, using binary search over a single packed literal."""
    if not probes:
        return F.lit(0)
    packed_probes = F.lit(b"".join(probe.to_bytes(width) for probe in probes))

    def advance(rank: Column, step: Column) -> Column:
        probe = F.substring(packed_probes, (rank + step - 1) * width + 1, width)
        return F.when(
            (rank + step <= len(probes)) & (probe <= key), rank + step
        ).otherwise(rank)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(len(probes).bit_length()))]),
        F.lit(0),
        advance,
    )


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges, each defined by its start boundary. ``width`` is the key length in bytes."""

    starts: Sequence[Boundary]
    width: int

    def exchange(self, df: DataFrame) -> DataFrame:
        """Derive ``range`` from ``key``, shuffle each range to the partition with that id, and sort within partitions."""
        range_id = _probe_rank(
            F.col("key"), [start.key for start in self.starts[1:]], self.width
        )
        partitioned_df = df.withColumn("range", range_id).repartitionById(
            len(self.starts), "range"
        )
        return partitioned_df.sortWithinPartitions("range", "key")


def _histogram(
    keys_df: DataFrame, probes: Sequence[int], width: int
) -> list[tuple[Boundary, Boundary]]:
    """Return the non-empty intervals between probes, each narrowed to its minimum and maximum key."""
    stats_df = keys_df.groupBy(
        _probe_rank(F.col("key"), probes, width).alias("interval")
    ).agg(F.min("key"), F.max("key"), zero_if_null(F.sum("size")), F.count("*"))
    intervals, end = [], Boundary(0, 0, 0)
    for _, min_key, max_key, size, n_rows in sorted(stats_df.collect()):
        start = end._replace(key=int.from_bytes(min_key))
        end = Boundary(
            int.from_bytes(max_key) + 1, start.size + size, start.rows + n_rows
        )
        intervals.append((start, end))
    return intervals


def find_ranges(keys_df: DataFrame, tolerances: Sequence[float]) -> KeyRanges:
    """Split a materialized table of ``key`` and ``size`` into equal-size ranges, with one split point per tolerance.

    A split point is resolved once it is within its tolerance (a fraction of one range) or is adjacent to a single key
    that spans its target. Each pass collects at most ``PROBES_PER_INTERVAL`` counts per unresolved split point,
    regardless of the row count.
    """
    n_ranges = len(tolerances) + 1
    origin = Boundary(0, 0, 0)
    if (first_row := keys_df.select("key").first()) is None:
        return KeyRanges([origin] * n_ranges, 1)
    width = len(first_row.key)
    resolved = {0: origin}
    probes = set()
    while len(resolved) < n_ranges:
        intervals, probes = _histogram(keys_df, sorted(probes), width), set()
        cumulative_sizes = [end.size for _, end in intervals]
        target_size = cumulative_sizes[-1] / n_ranges
        for split in set(range(n_ranges)) - set(resolved):
            start, end = intervals[bisect_left(cumulative_sizes, split * target_size)]
            error, nearest = min(
                (abs(boundary.size - split * target_size), boundary)
                for boundary in (start, end)
            )
            span = end.key - start.key
            if error <= tolerances[split - 1] * target_size or span == 1:
                resolved[split] = nearest
            else:
                probes.update(
                    start.key + span * step // PROBES_PER_INTERVAL
                    for step in range(PROBES_PER_INTERVAL + 1)
                )
    return KeyRanges([resolved[split] for split in range(n_ranges)], width)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's ``spark.sql.shuffle.partitions`` setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_shards(
    df: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName],
    size: Column,
    shards: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Sort rows by integer columns, write them to equal-size shards at ``path/shard=N``, and return the written data.

    Adds ``shard`` and ``slot``, a contiguous 0-based index within the shard, replacing input columns with those names.
    Each shard boundary deviates from its target by at most ``tolerance`` of a shard, or by half the rows of one key if
    that is larger. The number of tasks per shard depends on the session's shuffle partitions and does not affect the
    result. ``path`` must not already exist, so data is never overwritten.

    Nulls sort first, and a null size counts as zero. Rows that tie on all ``order_by`` columns, including duplicates,
    get adjacent slots in the same shard. Some shards are empty if there are too few rows; empty input writes no files.
    """
    tasks_per_shard = -(-shuffle_partitions(df) // shards)
    keyed_df = df.select(
        sort_key(*order_by).alias("key"),
        size.cast("long").alias("size"),
        F.struct("*").alias("row"),
    )
    with workspace(df.sparkSession) as scratch_dir:
        tolerances = [
            WORK_TOLERANCE if i % tasks_per_shard else tolerance * tasks_per_shard
            for i in range(1, shards * tasks_per_shard)
        ]
        ranges = find_ranges(
            materialize(keyed_df.select("key", "size"), scratch_dir), tolerances
        )

    # A shard boundary can be off by more than one task's range, so clamp the task boundaries to their shard.
    bounds = [*ranges.starts[::tasks_per_shard], max(ranges.starts)]
    starts = [
        min(max(start, bounds[i // tasks_per_shard]), bounds[i // tasks_per_shard + 1])
        for i, start in enumerate(ranges.starts)
    ]
    slot_offsets = np.array(
        [
            start.rows - bounds[i // tasks_per_shard].rows
            for i, start in enumerate(starts)
        ]
    )
    slot = (
        F.get(F.lit(slot_offsets), "range")
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    output_row = (
        F.col("row")
        .withField("shard", F.floor(F.col("range") / tasks_per_shard).cast("int"))
        .withField("slot", slot)
    )
    partitioned_df = KeyRanges(starts, ranges.width).exchange(keyed_df.drop("size"))
    sharded_df = (
        partitioned_df.select(output_row.alias("row"))
        .select("row.*")
        .sortWithinPartitions("shard", "slot")
    )
    return write_parquet(sharded_df, path, partition_by="shard", mode="error")
