"""Validating, deduplicating and merging batches into stored tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth.functions.columns import first_match
from tilth.operators.copies import drop_duplicate_rows
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.rows import union_by_name
from tilth.sources.scratch import checkpoint, materialize
from tilth.sources.versioned import StagedWrite, VersionedTable, partition_by_month


class KeyViolation(ValueError):
    """Raised when a primary key is null or duplicated."""


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``KeyViolation`` if the key column contains nulls or duplicates."""
    violation = (
        df.groupBy(key)
        .count()
        .filter(F.col(key).isNull() | (F.col("count") > 1))
        .first()
    )
    if violation:
        raise KeyViolation(
            f"{table_name}.{key} must be unique and filled, but {violation[1]} rows have {violation[0]!r}"
        )


def validate_batch(
    batch: DataFrame, key: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows of a batch with a ``reject_reason`` column, which is null for valid rows.

    Conflicting rows for the same key are all rejected, because there is no way to tell which is newest.
    """
    distinct_df = materialize(batch.distinct())
    conflicts_df = (
        distinct_df.groupBy(key)
        .agg(F.count("*").alias("_versions"))
        .filter(F.col("_versions") > 1)
    )
    reject_reason = first_match(
        [
            (F.col(key).isNull(), f"missing_{key}"),
            (F.col("_versions").isNotNull(), "conflicting_versions"),
            *[(F.col(name).isNull(), f"missing_{name}") for name in required_cols],
        ]
    )
    return lookup_join(distinct_df, conflicts_df, [key]).select(
        *distinct_df.columns, reject_reason.alias("reject_reason")
    )


def upsert(
    table: VersionedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    superseded: DataFrame | None = None,
    batch: str | None = None,
) -> None:
    """Upsert whole rows into a partitioned table by key, rewriting only the affected partitions.

    By default an update replaces the row with the same key in the same partition. If rows can move between partitions
    or change their key, pass all existing rows to delete as ``superseded``. ``updates_df`` is evaluated more than
    once, so checkpoint it if it is expensive to compute.
    """
    if not table.folders():
        table.replace(table.draft(updates_df, compact=True), batch=batch)
        return
    deletes_df = updates_df if superseded is None else broadcast_if_small(superseded)
    if partitions := table.partitions_of(
        updates_df if superseded is None else union_by_name([updates_df, deletes_df])
    ):
        unchanged_df = table.read(partitions).join(
            deletes_df.select(*keys), list(keys), "left_anti"
        )
        table.replace(
            table.draft(unchanged_df.unionByName(updates_df), compact=True),
            partitions,
            batch,
        )


def merge_increments(
    table: VersionedTable, increments_df: DataFrame, keys: Sequence[str], batch: str
) -> None:
    """Add a batch's sums and counts to the totals in a partitioned table. Replaying the last batch is a no-op."""
    if table.last_batch == batch:
        return
    if not table.folders():
        table.replace(table.draft(increments_df, compact=True), batch=batch)
        return
    metric_fields = [field for field in table.schema if field.name not in keys]
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in metric_fields
    ]
    increments_df = checkpoint(increments_df)
    if partitions := table.partitions_of(increments_df):
        totals_df = (
            table.read(partitions)
            .unionByName(increments_df)
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        table.replace(table.draft(totals_df, compact=True), partitions, batch)


class Ledger(VersionedTable):
    """A table of ingested rows, unique by ``key``, partitioned by the month of ``day`` and sorted by day and key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        day: str = "date",
    ) -> None:
        super().__init__(
            spark, path, schema, partition_by_month(day), cluster_by=(day, key)
        )
        self.key, self.day = key, day


def filter_new_rows(batch: DataFrame, *ledgers: Ledger) -> DataFrame:
    """Deduplicate a batch and drop rows whose key is in any of the ledgers, which must share key and day columns.

    Rows with the same key must be exact duplicates, and so have the same day. The ledger scan is therefore pruned to
    the batch's days and key range, and only keys are shuffled to find the few that were already ingested.
    """
    key, day = ledgers[0].key, F.col(ledgers[0].day)
    deduplicated_df = drop_duplicate_rows(batch, key)
    if not any(ledger.partitions for ledger in ledgers):
        return deduplicated_df
    bounds_exprs = (
        F.collect_set(ledgers[0].partition),
        F.collect_set(day),
        F.min(key),
        F.max(key),
    )
    months, days, min_key, max_key = batch.agg(*bounds_exprs).first()
    in_batch_range = (day.isin(days) | day.isNull()) & F.col(key).between(
        min_key, max_key
    )
    existing_keys_df = union_by_name(
        ledger.read(months).filter(in_batch_range).select(key) for ledger in ledgers
    )
    duplicate_keys_df = existing_keys_df.join(
        batch.select(key).distinct(), key, "left_semi"
    )
    return deduplicated_df.join(
        broadcast_if_small(duplicate_keys_df), key, "left_anti"
    ).select(batch.columns)


@contextmanager
def first_arrivals(ledger: Ledger, batch: DataFrame) -> Iterator[StagedWrite]:
    """Stage and yield the batch's rows that are not yet in the ledger, and append them once the block succeeds.

    If the ``with`` block fails, replaying the batch therefore yields the same rows again.
    """
    ledger.compact()
    staged_write = ledger.draft(filter_new_rows(batch, ledger))
    yield staged_write
    if staged_write.folders:
        ledger.append(staged_write)
