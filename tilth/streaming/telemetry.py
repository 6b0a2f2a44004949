"""Streaming jobs over sensor readings: validated ingest, weekly alert counts, device status and alert episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import first_match
from tilth.functions.dates import month_start, week_start
from tilth.functions.numeric import null_if_nan
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.rules import (
    LOW_BATTERY,
    MOISTURE_STRESS,
    PH_OUT_OF_RANGE,
    REPORT_INTERVAL_DAYS,
    alert_type,
)
from tilth.operators.joins import lookup_join
from tilth.operators.merge import (
    Ledger,
    merge_increments,
    first_arrivals,
    filter_new_rows,
    upsert,
)
from tilth.operators.rows import nan_to_null, union_by_name
from tilth.operators.windows import assign_run_numbers
from tilth.plans.fleet import filter_valid_readings
from tilth.sources.scratch import checkpoint, new_scratch_path
from tilth.sources.tables import Source, read_table
from tilth.sources.versioned import (
    VersionedTable,
    partition_by_month,
    partition_by_year,
)
from tilth.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

ACCEPTED = "accepted"

_EPISODE_KEYS = ["device_id", "alert_type"]


def validate_readings(
    readings: DataFrame, customers: DataFrame, divisions: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add an ``outcome`` column with each reading's first rejection reason, or ``accepted`` if there is none.

    Only distinct customer IDs are anti-joined to the customer table. Readings are then joined to the few unknown IDs.
    """
    unknown_customers = (
        readings.select("customer_id")
        .distinct()
        .join(customers, "customer_id", "left_anti")
    )
    known_divisions = divisions.select("division_id", F.lit(True).alias("_listed"))
    rejection_rules = [
        (F.col("device_id").isNull(), "no_device"),
        (~F.coalesce(calendar.covers(), F.lit(False)), "bad_date"),
        (F.col("customer_id").isNull() | F.col("_stranger"), "unknown_customer"),
        (F.col("_listed").isNull(), "unknown_division"),
    ]
    return (
        lookup_join(
            readings,
            unknown_customers.withColumn("_stranger", F.lit(True)),
            ["customer_id"],
        )
        .join(known_divisions, "division_id", "left")
        .select(
            *readings.columns, first_match(rejection_rules, ACCEPTED).alias("outcome")
        )
    )


def stream_telemetry_ingest(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write each reading exactly once to the ``out/accepted`` or ``out/quarantine`` table, partitioned by month.

    Each batch is deduplicated against both tables, so replays and redeliveries are idempotent. The dimension tables
    are reloaded for every batch. Returns every reading with its outcome.
    """
    out = out or new_scratch_path(spark, "ingest")
    readings = nan_to_null(read_stream(spark, source, "fact_iot_readings", pace))
    with_outcome = readings.withColumn("outcome", F.lit(ACCEPTED))
    accepted = Ledger(spark, f"{out}/accepted", readings.schema, "reading_id")
    quarantine = Ledger(spark, f"{out}/quarantine", with_outcome.schema, "reading_id")

    def process_batch(batch_df: DataFrame, _: str) -> None:
        customers = read_table(spark, source, "dim_customer")
        divisions = read_table(spark, source, "dim_division")
        new_readings = filter_new_rows(batch_df, accepted, quarantine)
        validated = validate_readings(new_readings, customers, divisions, calendar)
        accepted.append(accepted.draft(validated.filter(F.col("outcome") == ACCEPTED)))
        quarantine.append(
            quarantine.draft(
                validated.filter(F.col("outcome") != ACCEPTED).hint("rebalance", "date")
            )
        )
        accepted.compact()
        quarantine.compact()

    run_stream(readings, process_batch, out, pace)
    all_readings = union_by_name(
        [accepted.read().withColumn("outcome", F.lit(ACCEPTED)), quarantine.read()]
    )
    return all_readings.select("reading_id", "device_id", "date", "outcome")


def _count_by_week(classified: DataFrame) -> DataFrame:
    rules = {
        "low_battery": LOW_BATTERY,
        "ph_out_of_range": PH_OUT_OF_RANGE,
        "moisture_stress": MOISTURE_STRESS,
    }
    counts = [
        F.count_if(F.col("alert") == rule.label).alias(name)
        for name, rule in rules.items()
    ]
    return classified.groupBy("week_start", "division_id").agg(
        F.count("*").alias("readings"), *counts
    )


def stream_weekly_alerts(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``out/weekly`` table of reading and alert counts by week and division, using current alert rules."""
    out = out or new_scratch_path(spark, "weekly-alerts")
    classified = read_stream(spark, source, "fact_iot_readings", pace).select(
        "reading_id",
        week_start().alias("week_start"),
        "division_id",
        alert_type().alias("alert"),
    )
    dedup_ledger = Ledger(
        spark, f"{out}/seen", classified.schema, "reading_id", day="week_start"
    )
    weekly_table = VersionedTable(
        spark,
        f"{out}/weekly",
        _count_by_week(classified).schema,
        partition_by_year("week_start"),
    )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        with first_arrivals(dedup_ledger, batch_df) as new_readings:
            merge_increments(
                weekly_table,
                _count_by_week(new_readings.rows),
                ["week_start", "division_id"],
                batch_key,
            )

    run_stream(classified, process_batch, out, pace)
    return weekly_table.read()


def _get_latest_revisions(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy("device_id")
        .agg(F.max_by(F.struct("*"), "revision").alias("latest"))
        .select("latest.*")
    )


def get_current_status(changes: DataFrame) -> DataFrame:
    """Return the latest row for each device from the table maintained by ``stream_device_status``."""
    return _get_latest_revisions(changes).drop("revision")


def stream_device_status(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Maintain the ``out/status`` table with each device's latest reading and last known battery level.

    Spark's state store holds one row per device. The aggregates are minima and maxima by date and reading ID, so late
    or duplicate readings cannot overwrite newer state. Each batch appends only its own devices under a new
    ``revision``, and compaction drops older revisions. Read the table through ``get_current_status``.
    """
    out = out or new_scratch_path(spark, "device-status")
    sort_key = F.struct("date", "reading_id")
    battery = null_if_nan("battery_pct")
    reading_struct = F.struct(
        F.col("date").alias("last_date"),
        F.col("reading_id").alias("last_reading_id"),
        *["customer_id", "division_id", "alert_type"],
    )
    device_status = (
        filter_valid_readings(
            read_stream(spark, source, "fact_iot_readings", pace), calendar
        )
        .groupBy("device_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max(reading_struct).alias("last"),
            F.max_by(battery, F.when(battery.isNotNull(), sort_key)).alias(
                "battery_pct"
            ),
        )
        .select("device_id", "first_date", "last.*", "battery_pct")
    )
    status_table = VersionedTable(
        spark, f"{out}/status", device_status.withColumn("revision", F.lit(0)).schema
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        status_table.append(
            status_table.draft(
                batch_df.withColumn("revision", F.lit(status_table.version)).hint(
                    "rebalance"
                )
            )
        )
        status_table.compact(reduce=_get_latest_revisions)

    run_stream(device_status, process_batch, out, pace, mode="update")
    return get_current_status(status_table.read())


def _to_daily_episodes(alerts: DataFrame) -> DataFrame:
    """Aggregate alert readings into single-day episodes."""
    daily_counts = alerts.groupBy(
        *_EPISODE_KEYS, F.col("date").alias("start_date")
    ).agg(F.count("*").alias("alert_readings"))
    return daily_counts.select(
        *_EPISODE_KEYS,
        "start_date",
        F.col("start_date").alias("end_date"),
        "alert_readings",
    )


def _get_candidate_months(alerts: DataFrame, months_with_alerts: set[str]) -> set[str]:
    """Return the month partitions in which an episode near one of the new alerts could end.

    An episode has alerts in every month it spans, so the scan stops at the first month without any. An outlier date
    from a reset device clock therefore selects only its own month.
    """
    boundary_months = F.array(
        *[
            month_start(F.date_add("date", sign * REPORT_INTERVAL_DAYS))
            for sign in (-1, 1)
        ]
    )
    candidates = set()
    for (month,) in alerts.select(F.explode(boundary_months)).distinct().collect():
        while (partition := month.isoformat()[:7]) in months_with_alerts - candidates:
            candidates.add(partition)
            month = (month + timedelta(days=31)).replace(day=1)
    return candidates


def _filter_candidate_episodes(episodes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the stored episodes that the new alerts may extend or merge."""
    date_bounds = alerts.groupBy(_EPISODE_KEYS).agg(
        F.date_sub(F.min("date"), REPORT_INTERVAL_DAYS).alias("_from"),
        F.date_add(F.max("date"), REPORT_INTERVAL_DAYS).alias("_to"),
    )
    overlaps = (F.col("end_date") >= F.col("_from")) & (
        F.col("start_date") <= F.col("_to")
    )
    return (
        episodes.join(date_bounds, _EPISODE_KEYS)
        .filter(overlaps)
        .select(episodes.columns)
    )


def _merge_episodes(episodes: DataFrame) -> DataFrame:
    return (
        assign_run_numbers(
            episodes, _EPISODE_KEYS, "start_date", "end_date", REPORT_INTERVAL_DAYS
        )
        .groupBy(*_EPISODE_KEYS, "run_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("alert_readings").alias("alert_readings"),
        )
        .drop("run_no")
    )


def stream_alert_episodes(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``out/episodes`` table, sessionizing alerts by device and type with a maximum gap of one week.

    A late alert can bridge two stored episodes, in which case the merged episode replaces both in a single commit.
    """
    out = out or new_scratch_path(spark, "alert-episodes")
    readings = read_stream(spark, source, "fact_iot_readings", pace)
    alerts = (
        readings.filter("alert_flag")
        .select("reading_id", *_EPISODE_KEYS, "date")
        .dropna()
    )
    dedup_ledger = Ledger(spark, f"{out}/seen", alerts.schema, "reading_id")
    episodes_table = VersionedTable(
        spark,
        f"{out}/episodes",
        _to_daily_episodes(alerts).schema,
        partition_by_month("end_date"),
    )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        with first_arrivals(dedup_ledger, batch_df) as new_alerts:
            if new_alerts.folders and episodes_table.last_batch != batch_key:
                existing = episodes_table.read(
                    _get_candidate_months(new_alerts.rows, dedup_ledger.partitions)
                )
                candidates = checkpoint(
                    _filter_candidate_episodes(existing, new_alerts.rows)
                )
                merged = checkpoint(
                    _merge_episodes(
                        candidates.unionByName(_to_daily_episodes(new_alerts.rows))
                    )
                )
                upsert(
                    episodes_table,
                    merged,
                    [*_EPISODE_KEYS, "start_date"],
                    superseded=candidates,
                    batch=batch_key,
                )

    run_stream(alerts, process_batch, out, pace)
    return episodes_table.read()
