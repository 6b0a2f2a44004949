"""Row deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tilth.operators.joins import MAX_BROADCAST_BYTES, materialize_with_size


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences as ``copies``. Nulls compare as equal."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def drop_duplicate_rows(
    df: DataFrame, key: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Deduplicate a DataFrame in which rows with the same ``key`` are exact duplicates. The key must not be null.

    ``distinct`` shuffles every full row to remove a few duplicates. For an integer key, this first scans only the key
    column to build a bitmap of duplicate ids, in blocks of 64. If the bitmap is small enough to broadcast, only the
    rows with those ids are shuffled. Otherwise, and for non-integer keys, it falls back to ``distinct``.
    """
    if not isinstance(df.schema[key].dataType, IntegralType):
        return df.distinct()
    block_id = F.shiftright(key, 6)
    bit_mask = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    blocks_df = df.groupBy(block_id.alias("_block")).agg(
        F.bit_or(bit_mask).alias("seen"),
        F.bit_xor(bit_mask).alias("seen_odd"),
        F.count("*").alias("size"),
    )
    # Ids with an even count are duplicates. If they don't account for all extra rows, flag every id seen in the block.
    bitmap_expr = "if(size - bit_count(seen) = bit_count(seen ^ seen_odd), seen ^ seen_odd, seen) AS _repeats"
    bitmap_df, size_bytes = materialize_with_size(
        blocks_df.filter("size > bit_count(seen)").selectExpr("_block", bitmap_expr)
    )
    if size_bytes == 0:
        return df
    if size_bytes > max_broadcast_bytes:
        return df.distinct()
    in_bitmap = (block_id == F.col("_block")) & (
        F.col("_repeats").bitwiseAND(bit_mask) != 0
    )
    unique_df, candidates_df = (
        df.join(F.broadcast(bitmap_df), in_bitmap, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(candidates_df.distinct())
