"""Validate loaded fact tables against business rules. Redelivered readings are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import any_of, first_match
from tilth.functions.numeric import clip, null_if_nan
from tilth.model.rules import (
    ALERT_RULES,
    NO_ALERT,
    NUTRIENTS,
    SENSOR_RANGES,
    TOP_TIER,
    AlertRule,
    alert_type,
    net_amount,
)
from tilth.model.schemas import MONEY_TOTAL
from tilth.operators.copies import drop_duplicate_rows
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import Source, read_table, write_parquet


def sensor_range_validation(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write each reading once to ``out/bounded_readings`` with plausible values, and list every value changed."""
    readings_df = read_table(spark, source, "fact_iot_readings")
    clipped_cols = {
        sensor: clip(sensor, *bounds) for sensor, bounds in SENSOR_RANGES.items()
    }
    clipped_df = drop_duplicate_rows(readings_df, "reading_id").withColumns(
        clipped_cols
    )
    write_parquet(
        clipped_df, f"{out or new_scratch_path(spark, 'ranges')}/bounded_readings"
    )

    sensor_structs = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            null_if_nan(sensor).alias("raw_value"),
            value.alias("bounded_value"),
        )
        for sensor, value in clipped_cols.items()
    ]
    return (
        readings_df.filter(
            any_of(
                ~F.col(sensor).between(*bounds)
                for sensor, bounds in SENSOR_RANGES.items()
            )
        )
        .select("reading_id", "device_id", F.inline(F.array(*sensor_structs)))
        .filter(F.col("raw_value") != F.col("bounded_value"))
        .select("reading_id", "sensor", "device_id", "raw_value", "bounded_value")
        .distinct()
    )


def alert_reclassification(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    rules: tuple[AlertRule, ...] = ALERT_RULES,
) -> DataFrame:
    """Write each reading once to ``out/classified_readings`` under today's rules, and list those that now differ."""
    readings_df = drop_duplicate_rows(
        read_table(spark, source, "fact_iot_readings"), "reading_id"
    )
    new_type = alert_type(rules)
    classified_df = readings_df.withColumns(
        {"new_type": new_type, "new_flag": new_type != NO_ALERT}
    )
    written_df = write_parquet(
        classified_df, f"{out or new_scratch_path(spark, 'alerts')}/classified_readings"
    )
    is_unchanged = F.col("alert_type").eqNullSafe(F.col("new_type")) & F.col(
        "alert_flag"
    ).eqNullSafe(F.col("new_flag"))
    return written_df.filter(~is_unchanged).select(
        "reading_id",
        "device_id",
        F.col("alert_type").alias("stored_type"),
        F.col("alert_flag").alias("stored_flag"),
        "new_type",
        "new_flag",
    )


def with_nutrient_sensor_flag(
    readings_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Add a ``capable`` flag that is true if the device model is in the product tier with nutrient sensors."""
    capable_models_df = (
        products_df.filter(F.col("category") == TOP_TIER)
        .select("device_model")
        .distinct()
    )
    flagged_df = readings_df.join(
        capable_models_df.withColumn("capable", F.lit(True)), "device_model", "left"
    )
    return flagged_df.withColumn("capable", F.col("capable").isNotNull())


def nutrient_masking(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reading's nutrient values, nulling the placeholders sent by devices without a nutrient sensor."""
    readings_df = read_table(spark, source, "fact_iot_readings").select(
        "reading_id", "device_model", *NUTRIENTS
    )
    has_sensor = F.col("capable")
    return with_nutrient_sensor_flag(
        drop_duplicate_rows(readings_df, "reading_id"),
        read_table(spark, source, "dim_product"),
    ).select(
        "reading_id",
        *[F.when(has_sensor, null_if_nan(name)).alias(name) for name in NUTRIENTS],
        (
            ~has_sensor & any_of(null_if_nan(name).isNotNull() for name in NUTRIENTS)
        ).alias("was_masked"),
    )


def order_amount_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose billed amount doesn't match their quantity, price and discount, or can't be verified."""
    billed = F.col("billed_bdt")
    expected = F.col("expected_bdt")
    finding = first_match(
        [
            (expected.isNull(), "not_computable"),
            (billed.isNull(), "not_billed"),
            (billed > expected, "overbilled"),
            (billed < expected, "underbilled"),
        ]
    )
    return (
        read_table(spark, source, "fact_sales")
        .select(
            "order_id",
            F.col("total_amount_bdt").alias("billed_bdt"),
            net_amount().alias("expected_bdt"),
        )
        .withColumns(
            {
                "difference_bdt": (billed - expected).try_cast(MONEY_TOTAL),
                "finding": finding,
            }
        )
        .filter(F.col("finding").isNotNull())
    )
