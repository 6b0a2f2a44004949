"""Joins for star schemas.

Stored tables never get a broadcast hint: Spark broadcasts those below its size threshold and shuffles the rest.
A computed DataFrame is hinted only after its size has been measured, or if the code itself bounds its row count.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.columns import all_of
from tilth.functions.numeric import zero_if_null
from tilth.operators.rows import union_by_name, string_columns
from tilth.sources.scratch import checkpoint

ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 10_000
MEMBERS_PER_BLOCK = 10_000
MAX_BROADCAST_BYTES = 64 * 2**20


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame of primitive columns and return it with its estimated broadcast size in bytes."""
    checkpointed_df = checkpoint(df)
    row_bytes = sum(
        (zero_if_null(F.octet_length(name)) for name in string_columns(df)),
        F.lit(24 + 8 * len(df.columns)),
    )
    return (
        checkpointed_df,
        checkpointed_df.agg(zero_if_null(F.sum(row_bytes))).first()[0],
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a computed DataFrame and add a broadcast hint if its size is at most ``max_bytes``.

    Spark can't know an aggregate's size in advance. By the time adaptive query execution finds that it is small, the
    large side of the join has already been shuffled unnecessarily.
    """
    materialized_df, size_bytes = materialize_with_size(df)
    return F.broadcast(materialized_df) if size_bytes <= max_bytes else materialized_df


def find_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the keys with more than ``rows_per_task`` rows, with the number of tasks each needs as ``_ways``.

    At most ``MAX_HOT_KEYS`` are returned, largest first. Any key beyond that limit holds less than
    ``1 / MAX_HOT_KEYS`` of the rows and needs no skew handling.
    """
    task_counts_df = df.groupBy(*on).agg(
        F.ceil(F.count("*") / rows_per_task).alias("_ways")
    )
    return (
        task_counts_df.filter(F.col("_ways") > 1)
        .orderBy(F.desc("_ways"), *on)
        .limit(MAX_HOT_KEYS)
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other, as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in on}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join to a lookup table that has one row per key and may be too large to broadcast.

    Hot keys, including null, are salted with a hash of ``spread_by`` to distribute their rows over as many tasks as
    they need. Only the lookup rows of those keys are replicated.
    """
    hot_keys_df = F.broadcast(find_hot_keys(df, on, rows_per_task))
    num_salts = F.coalesce("_ways", F.lit(1))
    salted_df = join_null_safe(df, hot_keys_df, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = salted_df.drop("_ways").join(
        replicated_df.drop("_ways"), [*on, "_salt"], "left"
    )
    return joined_df.select(
        *df.columns, *[name for name in lookup_df.columns if name not in on]
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join to a computed lookup table with one row per key, using a broadcast join if it is small, else salting."""
    materialized_df, size_bytes = materialize_with_size(lookup_df)
    if size_bytes > max_bytes:
        return salted_lookup_join(df, materialized_df, on, spread_by=df.columns)
    return df.join(F.broadcast(materialized_df), list(on), "left").select(
        *df.columns, *materialized_df.drop(*on).columns
    )


def merge_aggregates(
    aggregates: Iterable[DataFrame], on: Sequence[str] = ()
) -> DataFrame:
    """Merge aggregates that have one row per key and distinct metric names, keeping all keys as in a full outer join.

    Fact tables must be aggregated before they are combined to avoid fan-out. One small ``groupBy`` replaces a chain
    of joins.
    """
    unioned_df = union_by_name(aggregates)
    metrics = [F.max(name).alias(name) for name in unioned_df.columns if name not in on]
    return unioned_df.groupBy(*on).agg(*metrics) if metrics else unioned_df.distinct()


def drill_across(
    spine_df: DataFrame, aggregates: Iterable[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Like ``merge_aggregates``, but return exactly the keys in the spine. Metrics without data are null."""
    merged_df = merge_aggregates(
        [spine_df.withColumn("_listed", F.lit(True)), *aggregates], on
    )
    return merged_df.filter("_listed").drop("_listed")


def attach_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using a scalar subquery."""
    totals_struct = totals_df.select(F.struct(*totals_df.columns)).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")


def cross_join_members(
    df: DataFrame, members_df: DataFrame, per_block: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Cross join with dimension members, such as the values of a slicer, so that combinations without data appear.

    There may be any number of members. They are hashed into blocks of about ``per_block``, and each block is joined
    separately.
    """
    last_block = members_df.agg(F.floor(F.count("*") / per_block)).scalar()
    blocks_df = (
        members_df.withColumn(
            "_block", F.pmod(F.xxhash64(*members_df.columns), last_block + 1)
        )
        .groupBy("_block")
        .agg(F.collect_list(F.struct(*members_df.columns)).alias("_members"))
    )
    replicated_df = df.withColumn("_last", last_block).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), "_last"))
    )
    return replicated_df.join(blocks_df, "_block").select(
        *df.columns, F.inline("_members")
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    date_col: str,
    tie_break: str,
    row_id: str,
) -> DataFrame:
    """Add the struct ``latest`` with the most recent history record for each row's key on or before its date.

    Ties within a date go to the highest ``tie_break``, and a null key or date matches nothing. Both sides are first
    reduced to one row per key and date, so a window partition's size depends on the key's number of distinct dates
    rather than its row count.
    """
    has_key_and_date = F.col(key).isNotNull() & F.col(date_col).isNotNull()
    events_df = history_df.filter(has_key_and_date).select(
        key, date_col, F.struct(*history_df.drop(key).columns).alias("latest")
    )
    lookup_keys_df = df.filter(has_key_and_date).select(
        key, date_col, F.lit(True).alias("_asked")
    )
    daily_df = (
        union_by_name([events_df, lookup_keys_df])
        .groupBy(key, date_col)
        .agg(
            F.max_by("latest", F.col("latest")[tie_break]).alias("latest"),
            F.max("_asked").alias("_asked"),
        )
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_df = (
        daily_df.withColumn("latest", F.last("latest", ignorenulls=True).over(window))
        .filter("_asked")
        .drop("_asked")
    )
    return salted_lookup_join(df, latest_df, [key, date_col], [row_id])
