"""Jobs that upsert the cleaned exports into the order, traffic and customer tables.

Each job stores its target table in ``out/table``, initialised from the source star schema on the first run, and
appends rejected rows to ``out/quarantine``. Upserts are atomic and idempotent: an interrupted merge leaves the
previous version in place, and merging the same export again changes nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.cleaning.exports import (
    clean_sales_export,
    clean_traffic_export,
    customer_dimension_build,
)
from tilth.functions.columns import first_match
from tilth.operators.joins import broadcast_if_small
from tilth.operators.merge import require_unique, validate_batch, upsert
from tilth.operators.rows import aggregate_by_month, nan_to_null
from tilth.plans.traffic import traffic_sums
from tilth.session import map_concurrently
from tilth.sources.files import exists
from tilth.sources.scratch import materialize, new_scratch_path
from tilth.sources.tables import Source, read_table
from tilth.sources.versioned import VersionedTable, partition_by_month


def _quarantine(rejected_df: DataFrame, path: str) -> None:
    """Append rejected rows to the quarantine, skipping those an earlier run recorded with the same reason."""
    spark = rejected_df.sparkSession
    if exists(spark, path):
        rejected_df = rejected_df.subtract(
            spark.read.schema(rejected_df.schema).parquet(path)
        )
    rejected_df.write.parquet(path, mode="append")


def _filter_by_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in the batch. ``df`` is shuffled only if the batch is too large to broadcast."""
    return df.join(broadcast_if_small(batch_df.select(key)), key, "left_semi")


def _with_merge_action(
    merged_df: DataFrame, actions_df: DataFrame, key: str, default_action: str
) -> DataFrame:
    """Add ``merge_action`` to the merged table, using ``default_action`` for keys that are not in the batch."""
    joined_df = merged_df.join(broadcast_if_small(actions_df), key, "left")
    return joined_df.select(
        *merged_df.columns,
        F.coalesce("merge_action", F.lit(default_action)).alias("merge_action"),
    )


def _prepare_upsert(
    base_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    required_cols: Sequence[str],
    partition: Column | None,
    out: str,
) -> tuple[VersionedTable, DataFrame]:
    """Initialise the target table on the first run and validate the batch. Return the target and the valid rows."""
    table = VersionedTable(
        batch_df.sparkSession, f"{out}/table", batch_df.schema, partition
    )

    def initialize_table() -> None:
        if table.version == 0:
            table.replace(table.draft(base_df.to(batch_df.schema)))

    def validate_and_quarantine() -> DataFrame:
        validated_df = materialize(validate_batch(batch_df, key, required_cols))
        _quarantine(
            validated_df.filter(F.col("reject_reason").isNotNull()), f"{out}/quarantine"
        )
        return validated_df.filter(F.col("reject_reason").isNull()).drop(
            "reject_reason"
        )

    return (
        table,
        map_concurrently(
            batch_df.sparkSession,
            lambda step: step(),
            [validate_and_quarantine, initialize_table],
        )[0],
    )


def _merge_fact(
    base_df: DataFrame, batch_df: DataFrame, key: str, out: str
) -> DataFrame:
    """Upsert a batch into a fact table partitioned by month, and return all rows with their ``merge_action``."""
    table, valid_df = _prepare_upsert(
        base_df, batch_df, key, ["date"], partition_by_month(), out
    )
    # An update may move a row to another month, so its previous partition must be located too.
    upsert(
        table,
        valid_df,
        [key],
        superseded=_filter_by_batch_keys(
            table.read().select(key, "date"), valid_df, key
        ),
    )

    replaced_df = _filter_by_batch_keys(
        base_df.select(key, F.lit("replaced").alias("merge_action")), valid_df, key
    )
    actions_df = (
        valid_df.select(key)
        .join(replaced_df, key, "left")
        .fillna("inserted", ["merge_action"])
    )
    return _with_merge_action(table.read(), actions_df, key, "kept")


def sales_upsert(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Upsert new and corrected orders. Return every order, labelled as kept, replaced or inserted."""
    base_df = read_table(spark, source, "fact_sales")
    batch_df = clean_sales_export(spark, source)
    merged_df = _merge_fact(
        base_df, batch_df, "order_id", out or new_scratch_path(spark, "sales")
    )
    return merged_df.select(
        "order_id",
        "date",
        "customer_id",
        "quantity",
        "total_amount_bdt",
        "merge_action",
    )


def traffic_upsert(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Upsert new and restated traffic rows, rewriting only the affected partitions. Return monthly totals."""
    base_df = read_table(spark, source, "fact_web_traffic")
    batch_df = clean_traffic_export(spark, source)
    merged_df = _merge_fact(
        base_df, batch_df, "traffic_id", out or new_scratch_path(spark, "traffic")
    )
    actions = ("kept", "replaced", "inserted")
    action_counts = [
        F.count_if(F.col("merge_action") == action).alias(f"{action}_rows")
        for action in actions
    ]
    return aggregate_by_month(merged_df, *action_counts, *traffic_sums())


def customer_upsert(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Upsert the customer dimension. Return every customer, labelled as inserted, updated or unchanged."""
    key = "customer_id"
    base_df = read_table(spark, source, "dim_customer")
    batch_df = customer_dimension_build(spark, source)
    table, valid_df = _prepare_upsert(
        base_df, batch_df, key, [], None, out or new_scratch_path(spark, "customers")
    )
    staged = table.draft(
        valid_df.unionByName(table.read().join(valid_df.select(key), key, "left_anti"))
    )
    require_unique(staged.rows, key, "dim_customer")
    table.replace(staged)

    before_df = _filter_by_batch_keys(nan_to_null(base_df), valid_df, key).select(
        key, F.struct(*batch_df.columns).alias("before")
    )
    cases = [
        (F.col("before").isNull(), "inserted"),
        (F.col("before") == F.struct(*batch_df.columns), "unchanged"),
    ]
    joined_df = nan_to_null(valid_df).join(before_df, key, "left")
    actions_df = joined_df.select(
        key, first_match(cases, "updated").alias("merge_action")
    )
    return _with_merge_action(nan_to_null(table.read()), actions_df, key, "unchanged")
