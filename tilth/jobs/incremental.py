"""Incrementally update the monthly telemetry rollup from new batches of readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.dates import month_start
from tilth.functions.numeric import zero_if_null, percent, null_if_nan, safe_divide
from tilth.model.schemas import STAR_SCHEMAS
from tilth.operators.joins import merge_aggregates
from tilth.operators.merge import Ledger, merge_increments, first_arrivals
from tilth.operators.rows import aggregate_by_month
from tilth.sources.files import create_json_atomically, list_names
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import Source, empty_table
from tilth.sources.versioned import VersionedTable

MEAN_COLUMNS = ("soil_moisture_pct", "soil_ph", "battery_pct")

_GROUP_KEYS = ["year_month", "division_name"]


def _select_rollup_input(readings_df: DataFrame) -> DataFrame:
    valid_df = readings_df.filter(F.col("division_name").isNotNull())
    return valid_df.select(
        "reading_id", "date", "division_name", "device_id", *MEAN_COLUMNS, "alert_flag"
    )


def _get_distinct_device_months(readings_df: DataFrame) -> DataFrame:
    """Return one row per distinct month, division and device in the readings."""
    active_devices_df = (
        readings_df.select(month_start().alias("date"), "division_name", "device_id")
        .dropna()
        .distinct()
    )
    return active_devices_df.select(
        "date", "division_name", F.to_json(F.struct("*")).alias("member")
    )


def _aggregate_totals(readings_df: DataFrame, device_months_df: DataFrame) -> DataFrame:
    reading_totals_df = aggregate_by_month(
        readings_df,
        F.count("*").alias("readings"),
        *[F.sum(null_if_nan(name)).alias(f"{name}_sum") for name in MEAN_COLUMNS],
        *[F.count(null_if_nan(name)).alias(f"{name}_count") for name in MEAN_COLUMNS],
        F.count_if("alert_flag").alias("alerts"),
        F.count("alert_flag").alias("flagged_readings"),
        by=["division_name"],
    )
    device_counts_df = aggregate_by_month(
        device_months_df, F.count("*").alias("active_devices"), by=["division_name"]
    )
    return merge_aggregates([reading_totals_df, device_counts_df], _GROUP_KEYS)


def compute_rollup_metrics(totals_df: DataFrame) -> DataFrame:
    """Compute averages and rates from the sums and counts maintained by ``telemetry_incremental_refresh``."""
    return totals_df.select(
        *_GROUP_KEYS,
        "readings",
        *[
            safe_divide(f"{name}_sum", f"{name}_count").alias(f"avg_{name}")
            for name in MEAN_COLUMNS
        ],
        percent("alerts", "flagged_readings").alias("alert_rate_pct"),
        zero_if_null("active_devices").alias("active_devices"),
    )


def telemetry_incremental_refresh(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Merge unprocessed batches into the ``out/rollup`` table in name order, and return its metrics.

    ``source`` is a directory with one Parquet file or subdirectory per batch, or a mapping from batch name to readings.
    The rollup stores sums and counts. Each batch is deduplicated against ``out/readings`` and ``out/devices``, so no
    reading is counted twice. Completed batches are recorded in ``out/applied`` and skipped on later runs.
    """
    out = out or new_scratch_path(spark, "telemetry")
    schema = STAR_SCHEMAS["fact_iot_readings"]
    empty_df = _select_rollup_input(empty_table(spark, schema))
    readings_ledger = Ledger(spark, f"{out}/readings", empty_df.schema, "reading_id")
    devices_ledger = Ledger(
        spark, f"{out}/devices", _get_distinct_device_months(empty_df).schema, "member"
    )
    rollup = VersionedTable(
        spark,
        f"{out}/rollup",
        _aggregate_totals(empty_df, devices_ledger.read([])).schema,
        F.col("year_month"),
    )

    is_mapping = isinstance(source, Mapping)
    pending_batches = set(source if is_mapping else list_names(spark, source)) - set(
        list_names(spark, f"{out}/applied")
    )
    # If a batch was interrupted after its merge, replay it first, while it is still the rollup's last committed batch.
    for batch_id in sorted(
        pending_batches, key=lambda name: (name != rollup.last_batch, name)
    ):
        batch_df = (
            source[batch_id]
            if is_mapping
            else spark.read.schema(schema).parquet(f"{source}/{batch_id}")
        )
        with (
            first_arrivals(
                readings_ledger, _select_rollup_input(batch_df)
            ) as new_readings,
            first_arrivals(
                devices_ledger, _get_distinct_device_months(new_readings.rows)
            ) as new_device_months,
        ):
            merge_increments(
                rollup,
                _aggregate_totals(new_readings.rows, new_device_months.rows),
                _GROUP_KEYS,
                batch_id,
            )
        create_json_atomically(
            spark,
            f"{out}/applied/{batch_id}",
            {"months_restated": list(new_readings.folders)},
        )
    return compute_rollup_metrics(rollup.read())
