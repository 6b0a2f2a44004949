"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName
from tilth.operators.joins import (
    ROWS_PER_TASK,
    find_hot_keys,
    join_null_safe,
    materialize_with_size,
)
from tilth.operators.windows import running_total
from tilth.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must uniquely identify each row.

    A range sort splits the rows into even partitions, even if the leading sort column is skewed. Each task numbers its
    own partition, and the row counts of earlier partitions are then added as an offset. The sorted rows are
    materialized first, because the partition bounds are sampled and could differ if the sort ran twice.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_tick": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_sizes_df = sorted_df.groupBy("_slice").agg(
        F.count("*").alias("_rows"), F.max("_tick").alias("_last_tick")
    )
    # Safe to broadcast: one row per sort partition, so its size depends on the shuffle settings and not on the data.
    offsets_df = partition_sizes_df.select(
        "_slice",
        (running_total("_rows", "_slice") - F.col("_last_tick")).alias("_shift"),
    )
    row_number = F.col("_tick") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def with_next_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the struct ``following`` with the values of the next row for the same key, or null for the key's last row.

    This is a skew-safe ``lead`` for unaggregated rows. Regular keys use a window. The rows of hot keys, which are too
    large for one task, are numbered instead and self-joined on the row number.
    """
    hot_keys_df, size_bytes = materialize_with_size(
        find_hot_keys(df, [key], rows_per_task).select(key)
    )
    next_values = F.lead(F.struct(*value_cols)).over(
        Window.partitionBy(key).orderBy(*order_by)
    )
    if size_bytes == 0:
        return df.withColumn("following", next_values)
    regular_df, skewed_df = (
        join_null_safe(df, F.broadcast(hot_keys_df), [key], how)
        for how in ("left_anti", "left_semi")
    )
    numbered_df = add_row_numbers(skewed_df, [key, *order_by], "_position")
    next_rows_df = numbered_df.select(
        key,
        (F.col("_position") - 1).alias("_position"),
        F.struct(*value_cols).alias("following"),
    )
    joined_df = join_null_safe(
        numbered_df, next_rows_df, ["_position", key], "left"
    ).drop("_position")
    return regular_df.withColumn("following", next_values).unionByName(joined_df)
