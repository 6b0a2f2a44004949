"""Soil condition and alert analyses by division and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.dates import month_label, month_start
from tilth.functions.numeric import (
    round_float_noise,
    null_if_nan,
    rounded_mean,
    rounded_percent,
)
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.rules import ALL, NO_ALERT, NUTRIENTS, SENSOR_RANGES
from tilth.operators.copies import drop_duplicate_rows
from tilth.operators.joins import lookup_join, merge_aggregates
from tilth.operators.quantiles import exact_quantile
from tilth.operators.rows import aggregate_by_month
from tilth.operators.windows import group_total
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import Source, read_table, write_parquet

# 2**14 registers give a HyperLogLog sketch of at most 16 KB with a standard error of 0.8%.
DEVICE_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def device_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return each division's alert rate and mean soil metrics over all raw readings, highest alert rate first."""
    return (
        read_table(spark, source, "fact_iot_readings")
        .groupBy("division_name")
        .agg(
            F.count("*").alias("total_readings"),
            F.count_if("alert_flag").alias("alert_readings"),
            rounded_percent(F.count_if("alert_flag"), F.count("*"), 2).alias(
                "alert_rate_pct"
            ),
            rounded_mean("soil_moisture_pct", 1).alias("avg_soil_moisture_pct"),
            rounded_mean("soil_ph", 2).alias("avg_soil_ph"),
        )
        .orderBy(F.desc("alert_rate_pct"))
    )


def alert_type_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count device-reported alerts by type, most frequent first, with shares as whole percentages."""
    return alert_shares(
        read_table(spark, source, "fact_iot_readings").withColumn("readings", F.lit(1))
    )


def device_alert_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count ``readings`` per device, alert flag and alert type, as input for both fleet size and alert shares."""
    readings = read_table(spark, source, "fact_iot_readings")
    return readings.groupBy("device_id", "alert_flag", "alert_type").agg(
        F.count("*").alias("readings")
    )


def alert_shares(counts: DataFrame) -> DataFrame:
    """Compute ``alert_type_mix`` from pre-aggregated rows with a ``readings`` count."""
    alerts = counts.filter("alert_flag").filter(F.col("alert_type") != NO_ALERT)
    type_counts = alerts.groupBy("alert_type").agg(
        F.sum("readings").alias("alert_readings")
    )
    share = rounded_percent("alert_readings", "all_alerts", 0, half_even=True).cast(
        "long"
    )
    return (
        type_counts.withColumn("all_alerts", group_total("alert_readings"))
        .select(*type_counts.columns, share.alias("share_pct"))
        .orderBy(F.desc("alert_readings"))
    )


def monthly_devices(readings: DataFrame) -> DataFrame:
    """Count ``active_devices`` per month and non-null division.

    An exact distinct count shuffles one row per device, so it is computed separately from the other rollup metrics.
    Partial aggregation reduces those to a few rows per task; combined with this count, they would shuffle per device.
    """
    valid_readings = readings.filter(F.col("division_name").isNotNull())
    return aggregate_by_month(
        valid_readings,
        F.count_distinct("device_id").alias("active_devices"),
        by=["division_name"],
    )


def monthly_conditions(readings: DataFrame) -> DataFrame:
    """Return rounded soil and battery means and the alert rate per month and non-null division."""
    return aggregate_by_month(
        readings.filter(F.col("division_name").isNotNull()),
        rounded_mean("soil_moisture_pct", 1, half_even=True).alias(
            "avg_soil_moisture_pct"
        ),
        rounded_mean("soil_ph", 2, half_even=True).alias("avg_soil_ph"),
        rounded_mean("battery_pct", 1, half_even=True).alias("avg_battery_pct"),
        rounded_percent(
            F.count_if("alert_flag"), F.count("alert_flag"), 2, half_even=True
        ).alias("alert_rate_pct"),
        by=["division_name"],
    )


def telemetry_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return soil and battery means, alert rate and active devices per month and non-null division.

    The alert rate excludes rows with a null flag. A device that moved is counted in each division it reported from.
    """
    readings = read_table(spark, source, "fact_iot_readings")
    return merge_aggregates(
        [monthly_conditions(readings), monthly_devices(readings)],
        ["year_month", "division_name"],
    )


def soil_ph_outliers(
    spark: SparkSession, source: Source, max_deviation: float = 2.0
) -> DataFrame:
    """Find calibration candidates: readings whose pH is far from the exact median for their district and month."""
    group_keys = ["division_name", "district_name", "month"]
    readings = (
        read_table(spark, source, "fact_iot_readings")
        .dropna(subset=["division_name", "district_name", "soil_ph"])
        .select(
            "reading_id",
            "device_id",
            "soil_ph",
            "division_name",
            "district_name",
            month_start().alias("month"),
        )
    )
    deduplicated = drop_duplicate_rows(readings.drop("device_id"), "reading_id")
    medians = exact_quantile(deduplicated, "soil_ph", group_keys)
    deviation = round_float_noise(F.col("soil_ph") - F.col("quantile"))
    outliers = lookup_join(readings, medians, group_keys).filter(
        F.abs(deviation) > max_deviation
    )
    return outliers.select(
        "reading_id",
        "device_id",
        month_label("month").alias("year_month"),
        "soil_ph",
        round_float_noise(F.col("quantile")).alias("median_ph"),
        deviation.alias("deviation"),
        F.col("value_count").alias("peer_readings"),
    ).distinct()


def estimate_devices(sketches: DataFrame) -> DataFrame:
    """Estimate device counts per month and division, with subtotals and a grand total, from stored sketches alone."""
    merged_sketch = F.hll_union_agg("device_sketch")
    totals = sketches.cube("year_month", "division_id").agg(
        F.sum("reading_rows").alias("reading_rows"),
        # Force a merge with a self-union: an unmerged sketch's estimate uses its update history and varies by row order.
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "approx_devices"
        ),
    )
    return totals.fillna(ALL, ["year_month", "division_id"])


def approx_active_devices(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Estimate active devices per month and division, with totals that count each device only once.

    One HyperLogLog sketch per month and division is written to ``out/device_sketches``. Unlike distinct counts,
    sketches are mergeable, so other rollups can be computed later without rescanning the telemetry.
    """
    readings = read_table(spark, source, "fact_iot_readings").filter(calendar.covers())
    sketches = aggregate_by_month(
        readings.filter(
            F.col("device_id").isNotNull() & F.col("division_id").isNotNull()
        ),
        F.count("*").alias("reading_rows"),
        # Hash the ID first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("device_id"), DEVICE_SKETCH_BITS).alias(
            "device_sketch"
        ),
        by=["division_id"],
    )
    return estimate_devices(
        write_parquet(
            sketches, f"{out or new_scratch_path(spark, 'devices')}/device_sketches"
        )
    )


def approx_sensor_percentiles(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each non-nutrient sensor, per month and non-null division."""
    sensors = [sensor for sensor in SENSOR_RANGES if sensor not in NUTRIENTS]
    readings = read_table(spark, source, "fact_iot_readings").filter(calendar.covers())
    summaries = [
        F.struct(
            F.count(null_if_nan(sensor)).alias("count"),
            F.percentile_approx(
                null_if_nan(sensor), [0.1, 0.5, 0.9], PERCENTILE_ACCURACY
            ).alias("percentiles"),
        ).alias(sensor)
        for sensor in sensors
    ]
    keys = ["year_month", "division_name"]
    wide = aggregate_by_month(
        readings.filter(F.col("division_name").isNotNull()),
        *summaries,
        by=["division_name"],
    )
    per_sensor = wide.unpivot(keys, sensors, "sensor", "summary").filter(
        F.col("summary.count") > 0
    )
    percentiles = [
        F.col("summary.percentiles")[index].alias(name)
        for index, name in enumerate(["p10", "p50", "p90"])
    ]
    return per_sensor.select(
        *keys, "sensor", F.col("summary.count").alias("value_count"), *percentiles
    )
