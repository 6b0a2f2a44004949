"""Device-level analyses: deployments, reporting coverage and battery drain.

Readings are aggregated to one row per device and day before any window function runs. This limits skew: even for a
device that sends excessive readings, a window partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.functions.dates import month_start, count_scheduled_periods
from tilth.functions.numeric import round_float_noise, percent
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.rules import (
    ENTRY_TIER,
    LOW_BATTERY,
    REPORT_INTERVAL_DAYS,
    SENSOR_RANGES,
    TOP_TIER,
)
from tilth.operators.copies import drop_duplicate_rows
from tilth.operators.numbering import add_row_numbers
from tilth.operators.rows import aggregate_by_month, expand_schedule, first_per_key
from tilth.operators.windows import previous_value
from tilth.sources.scratch import materialize
from tilth.sources.tables import Source, read_table

# An increase of more than this many percentage points means that the battery was recharged or replaced.
RECHARGE_JUMP_PCT = 20
MIN_RUN_READINGS = 3


def filter_valid_readings(readings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return readings with a non-null device ID and a device-reported date within the calendar."""
    return readings.filter(F.col("device_id").isNotNull() & calendar.covers())


def _first_connected_orders(spark: SparkSession, source: Source) -> DataFrame:
    products = read_table(spark, source, "dim_product").filter(
        F.col("category") != ENTRY_TIER
    )
    models = products.select(
        "product_id",
        "device_model",
        (F.col("category") == TOP_TIER).alias("has_nutrients"),
    )
    orders = (
        read_table(spark, source, "fact_sales")
        .filter(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .select(
            "product_id",
            "customer_id",
            "order_id",
            "date",
            "division_name",
            "district_name",
        )
        .withColumnRenamed("date", "order_date")
    )
    connected_orders = orders.join(models, "product_id").drop("product_id")
    return first_per_key(connected_orders, "customer_id", ["order_date", "order_id"])


def device_deployments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deployed fleet: each customer's first order of a telemetry-enabled model, numbered in date order."""
    deployments = _first_connected_orders(spark, source)
    numbered = add_row_numbers(deployments, ["order_date", "order_id"], "deployment_no")
    return numbered.select(
        "customer_id", "deployment_no", *deployments.drop("customer_id").columns
    )


def deployment_coverage(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compare expected and received weekly reports from sold devices, per due month and delivery division.

    Each deployment is expected to report weekly from its order date; only reports due within the calendar are counted.
    The schedule is derived from orders, so it includes devices that were never activated and are absent from the
    readings. ``never_reported`` counts the ``deployments_due`` with no readings on or after their order date.
    """
    deployments = _first_connected_orders(spark, source).select(
        "customer_id", "order_date", "division_name"
    )
    readings = read_table(spark, source, "fact_iot_readings").filter(
        F.col("date") <= calendar.end
    )
    report_dates = readings.groupBy("customer_id").agg(
        F.collect_set("date").alias("days")
    )
    week_offsets = F.transform(
        "days",
        lambda day: F.floor(F.datediff(day, "order_date") / REPORT_INTERVAL_DAYS),
    )
    reported_weeks = F.coalesce(
        F.filter(F.array_distinct(week_offsets), lambda week: week >= 0), F.array()
    )
    activity = materialize(
        deployments.join(report_dates, "customer_id", "left")
        .withColumn("weeks", reported_weeks)
        .drop("days")
    )

    schedule = expand_schedule(
        activity, "order_date", F.lit(calendar.end), REPORT_INTERVAL_DAYS
    )
    period_start = F.greatest(month_start(), F.lit(calendar.start), "order_date")
    is_first_in_month = F.datediff("date", period_start) < REPORT_INTERVAL_DAYS
    reports_met = F.count_if(F.array_contains("weeks", F.col("period_no")))
    return aggregate_by_month(
        schedule.withColumnRenamed("due_date", "date").filter(calendar.covers()),
        F.count("*").alias("reports_due"),
        reports_met.alias("reports_met"),
        percent(reports_met, F.count("*")).alias("coverage_pct"),
        F.count_if(is_first_in_month).alias("deployments_due"),
        F.count_if(is_first_in_month & (F.size("weeks") == 0)).alias("never_reported"),
        by=["division_name"],
    )


def reading_schedule(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count distinct readings per device for every full week from its first reading to the end of the calendar."""
    readings = filter_valid_readings(
        read_table(spark, source, "fact_iot_readings"), calendar
    )
    deduplicated = drop_duplicate_rows(
        readings.select("reading_id", "device_id", "date"), "reading_id"
    )
    daily_counts = deduplicated.groupBy("device_id", "date").agg(
        F.count("*").alias("readings")
    )
    # All windows share one sort. Grouping or ordering by week would make a task buffer its rows several times.
    device_window = Window.partitionBy("device_id").orderBy("date")
    cumulative_window = device_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = daily_counts.select(
        "device_id",
        "date",
        F.min("date").over(cumulative_window).alias("start"),
        F.sum("readings").over(cumulative_window).alias("total"),
        F.lead("date").over(device_window).alias("next_date"),
    )
    week, next_week = (
        (F.datediff(day, "start") / REPORT_INTERVAL_DAYS).cast("int")
        for day in ("date", "next_date")
    )
    num_weeks = count_scheduled_periods(
        "start", F.lit(calendar.end), REPORT_INTERVAL_DAYS
    )
    # Keep only the last reported day of each scheduled week, so the running total's delta is that week's count.
    week_ranges = (
        running_totals.withColumns(
            {"week": week, "until": F.least(next_week, num_weeks) - 1}
        )
        .filter(F.col("week") <= F.col("until"))
        .withColumn(
            "readings", F.col("total") - F.lag("total", default=0).over(device_window)
        )
    )
    # Week 0 always has a reading, so exploding each reported week up to the next one fills all gaps without a join.
    return week_ranges.withColumn(
        "week_no", F.explode(F.sequence("week", "until"))
    ).select(
        "device_id",
        "week_no",
        F.date_add("start", F.col("week_no") * REPORT_INTERVAL_DAYS).alias("due_date"),
        F.when(F.col("week_no") == F.col("week"), F.col("readings"))
        .otherwise(0)
        .alias("readings"),
    )


def device_reporting_gaps(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each device's reporting gaps longer than a week. ``next_seen`` is null if the gap is ongoing."""
    readings = filter_valid_readings(
        read_table(spark, source, "fact_iot_readings"), calendar
    )
    # The calendar bounds the set to a few hundred dates, and collect_set needs one shuffle where a window needs two.
    device_dates = readings.groupBy("device_id").agg(
        F.sort_array(F.collect_set("date")).alias("days")
    )
    return (
        device_dates.select("*", F.posexplode("days").alias("position", "last_seen"))
        .select(
            "device_id",
            "last_seen",
            F.get("days", F.col("position") + 1).alias("next_seen"),
        )
        .withColumn(
            "gap_days",
            F.datediff(F.coalesce("next_seen", F.lit(calendar.end)), "last_seen"),
        )
        .filter(F.col("gap_days") > REPORT_INTERVAL_DAYS)
    )


def battery_drain_rates(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute each device's daily battery drain since its last recharge and the days until a low-battery alert."""
    readings = filter_valid_readings(
        read_table(spark, source, "fact_iot_readings"), calendar
    )
    daily_levels = (
        readings.filter(F.col("battery_pct").between(*SENSOR_RANGES["battery_pct"]))
        .groupBy("device_id", "date")
        .agg(F.max_by("battery_pct", "reading_id").alias("level"))
    )
    is_recharge = (
        round_float_noise(
            F.col("level") - previous_value("level", "date", ["device_id"])
        )
        > RECHARGE_JUMP_PCT
    )
    flagged = daily_levels.withColumn(
        "opened", F.when(F.coalesce(is_recharge, F.lit(True)), F.col("date"))
    )
    with_run_start = flagged.withColumn(
        "run_start", F.max("opened").over(Window.partitionBy("device_id"))
    )

    last_level = F.max_by("level", "date")
    drain = F.try_divide(
        round_float_noise(F.min_by("level", "date") - last_level),
        F.datediff(F.max("date"), F.min("date")),
    )
    latest_runs = (
        with_run_start.filter(F.col("date") >= F.col("run_start"))
        .groupBy("device_id", "run_start")
        .agg(
            F.count("*").alias("run_readings"),
            last_level.alias("last_battery_pct"),
            drain.alias("drain_per_day"),
        )
        .filter(F.col("run_readings") >= MIN_RUN_READINGS)
    )
    headroom = round_float_noise(F.col("last_battery_pct") - LOW_BATTERY.low)
    rate = F.col("drain_per_day")
    return latest_runs.withColumn(
        "days_to_low", F.when(headroom <= 0, 0.0).when(rate > 0, headroom / rate)
    )
