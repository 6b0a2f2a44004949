"""Nitrogen, phosphorus and potassium estimation for devices without nutrient sensors."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.cleaning.validation import with_nutrient_sensor_flag
from tilth.functions.columns import all_of
from tilth.functions.dates import yearly_fourier_terms
from tilth.functions.numeric import clip, zero_if_null, null_if_nan
from tilth.learning.modelling import HOLDOUT_START
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.rules import NUTRIENTS, SENSOR_RANGES
from tilth.operators.copies import drop_duplicate_rows
from tilth.operators.joins import attach_totals
from tilth.operators.regression import predicted_value, fit_least_squares
from tilth.sources.scratch import materialize, new_scratch_path
from tilth.sources.tables import Source, read_table, write_json, write_parquet

# Degree of the polynomial fitted for each sensor.
POLYNOMIAL_DEGREES = {
    "soil_moisture_pct": 3,
    "soil_ph": 4,
    "soil_temp_c": 1,
    "air_humidity_pct": 1,
}

# Pseudo-count of zero-residual readings that shrinks each district's offset towards zero.
OFFSET_SHRINKAGE = 20

_LOCATION_KEYS = ["division_name", "district_name"]
_ESTIMATE_COLUMNS = {
    nutrient: nutrient.replace("_ppm", "_estimate") for nutrient in NUTRIENTS
}


def _build_features() -> dict[str, Column]:
    """Build seasonal terms and polynomial terms of each sensor scaled to [-1, 1]. Missing values get the midpoint."""
    features = {
        name: zero_if_null(term) for name, term in yearly_fourier_terms().items()
    }
    for sensor, degree in POLYNOMIAL_DEGREES.items():
        low, high = SENSOR_RANGES[sensor]
        power = scaled = zero_if_null(
            (clip(sensor, low, high) - (low + high) / 2) * (2 / (high - low))
        )
        for exponent in range(1, degree + 1):
            features[f"{sensor}_{exponent}"], power = power, power * scaled
    return features


def _train(train_df: DataFrame, model_path: str) -> None:
    features = _build_features()
    features_df = train_df.withColumns(features)
    coefficients_df = write_parquet(
        fit_least_squares(features_df, NUTRIENTS, list(features)),
        f"{model_path}/curves",
    )
    offsets = [
        (
            F.sum(F.col(name) - predicted_value(name, list(features)))
            / (F.count("*") + OFFSET_SHRINKAGE)
        ).alias(f"{name}_offset")
        for name in NUTRIENTS
    ]
    write_parquet(
        attach_totals(features_df, coefficients_df)
        .groupBy(_LOCATION_KEYS)
        .agg(*offsets),
        f"{model_path}/districts",
    )


def estimate_nutrients(readings_df: DataFrame, model_path: str) -> DataFrame:
    """Add an estimate column for each nutrient using the saved model. Estimates are never null or negative."""
    reader = readings_df.sparkSession.read
    features = _build_features()
    joined_df = readings_df.withColumns(features).join(
        reader.parquet(f"{model_path}/districts"), _LOCATION_KEYS, "left"
    )
    estimates = [
        F.greatest(
            predicted_value(name, list(features)) + zero_if_null(f"{name}_offset"),
            F.lit(0.0),
        ).alias(estimate_col)
        for name, estimate_col in _ESTIMATE_COLUMNS.items()
    ]
    return attach_totals(joined_df, reader.parquet(f"{model_path}/curves")).select(
        *readings_df.columns, *estimates
    )


def _compute_rmse(holdout_df: DataFrame, model_path: str) -> DataFrame:
    """Compute each nutrient's RMSE for the model and for a baseline that always predicts the training mean."""

    def build_metrics(name: str) -> Column:
        prediction_cols = {
            "rmse": _ESTIMATE_COLUMNS[name],
            "training_mean_rmse": f"{name}_fit.mean",
        }
        metrics = [
            F.sqrt(F.avg((F.col(name) - F.col(col)) ** 2)).alias(metric)
            for metric, col in prediction_cols.items()
        ]
        return F.struct(
            F.lit(name).alias("nutrient"), F.count("*").alias("readings"), *metrics
        )

    joined_df = attach_totals(
        holdout_df, holdout_df.sparkSession.read.parquet(f"{model_path}/curves")
    )
    return joined_df.agg(
        F.array(*map(build_metrics, NUTRIENTS)).alias("errors")
    ).select(F.inline("errors"))


def nutrient_estimation(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    holdout_start: date = HOLDOUT_START,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Train on devices with nutrient sensors, and estimate nutrients for every holdout reading.

    The first pass regresses all three nutrients on polynomial sensor features and seasonal terms. The second computes
    per-district offsets from the residuals. Writes ``model``, ``estimates`` and ``quality`` under ``out``.
    """
    out = out or new_scratch_path(spark, "nutrients")
    readings_df = read_table(spark, source, "fact_iot_readings").filter(
        calendar.covers()
    )
    readings_df = readings_df.select(
        "reading_id",
        "date",
        "device_model",
        *_LOCATION_KEYS,
        *POLYNOMIAL_DEGREES,
        *NUTRIENTS,
    )
    readings_df = with_nutrient_sensor_flag(
        drop_duplicate_rows(readings_df, "reading_id"),
        read_table(spark, source, "dim_product"),
    )
    is_measured = all_of(
        [
            F.col("capable"),
            *[null_if_nan(nutrient).isNotNull() for nutrient in NUTRIENTS],
        ]
    )
    is_holdout = F.col("date") >= holdout_start
    readings_df = materialize(readings_df.filter(is_measured | is_holdout))
    _train(readings_df.filter(is_measured & ~is_holdout), f"{out}/model")

    scored_df = estimate_nutrients(
        readings_df.filter(is_holdout).withColumn("is_measured", is_measured),
        f"{out}/model",
    )
    output_cols = ["reading_id", "is_measured", *_ESTIMATE_COLUMNS.values()]
    estimates_df = write_parquet(
        scored_df.select(*output_cols, *NUTRIENTS), f"{out}/estimates"
    )
    write_json(
        _compute_rmse(estimates_df.filter("is_measured"), f"{out}/model"),
        f"{out}/quality",
    )
    return estimates_df.select(output_cols)
