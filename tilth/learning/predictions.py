"""Classification jobs that predict device alerts and low customer satisfaction (CSAT) scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.learning.modelling import (
    HOLDOUT_START,
    Classifier,
    PiecewiseLinearFeature,
    evaluate_classifier,
)
from tilth.model.calendar import CALENDAR, Calendar
from tilth.operators.copies import drop_duplicate_rows
from tilth.operators.numbering import with_next_row
from tilth.plans.fleet import filter_valid_readings
from tilth.sources.scratch import materialize, new_scratch_path
from tilth.sources.tables import Source, read_table, write_json, write_parquet

LOW_CSAT_THRESHOLD = 2

# Knots are denser near the alert thresholds, where a small drift determines whether the next reading alerts.
NEXT_ALERT_CLASSIFIER = Classifier(
    [
        PiecewiseLinearFeature(
            "soil_ph", [3.0, 4.6, 5.2, 5.8, 7.2, 7.8, 8.4, 10.0], typical=6.5, step=0.1
        ),
        PiecewiseLinearFeature(
            "soil_moisture_pct", [5, 15, 25, 40, 75, 90], typical=40, step=2.5
        ),
        PiecewiseLinearFeature("battery_pct", [10, 15, 20, 30], typical=30, step=1),
        PiecewiseLinearFeature("alert_flag", [0, 1], typical=0, step=1),
    ]
)

LOW_CSAT_CLASSIFIER = Classifier(
    [
        PiecewiseLinearFeature(
            "resolution_time_hrs", [0, 4, 8, 16, 32, 64, 128], typical=8, step=0.25
        )
    ],
    ["category", "status"],
)


def _with_next_alert(readings_df: DataFrame) -> DataFrame:
    paired_df = with_next_row(
        readings_df, "device_id", ["date", "reading_id"], ["alert_flag"]
    )
    return paired_df.withColumn("next_alert", F.col("following.alert_flag")).drop(
        "following"
    )


def next_alert_prediction(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    holdout_start: date = HOLDOUT_START,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Train a classifier to predict whether a device's next reading raises an alert, and score the holdout readings.

    Training uses only data before ``holdout_start``. Writes ``model``, ``scores`` and ``quality`` under ``out``.
    """
    out = out or new_scratch_path(spark, "next-alert")
    readings_df = filter_valid_readings(
        read_table(spark, source, "fact_iot_readings"), calendar
    )
    features_df = readings_df.select(
        "reading_id",
        "device_id",
        "date",
        *[feature.name for feature in NEXT_ALERT_CLASSIFIER.curves],
    )
    deduped_df = materialize(drop_duplicate_rows(features_df, "reading_id"))
    is_holdout = F.col("date") >= holdout_start
    NEXT_ALERT_CLASSIFIER.train(
        _with_next_alert(deduped_df.filter(~is_holdout)), "next_alert", f"{out}/model"
    )

    scored_df = NEXT_ALERT_CLASSIFIER.score(
        _with_next_alert(deduped_df.filter(is_holdout)),
        f"{out}/model",
        "alert_probability",
    )
    predictions_df = write_parquet(
        scored_df.select("reading_id", "device_id", "next_alert", "alert_probability"),
        f"{out}/scores",
    )
    write_json(
        evaluate_classifier(predictions_df, "next_alert", "alert_probability"),
        f"{out}/quality",
    )
    return predictions_df


def low_csat_prediction(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a classifier to predict low CSAT from resolution time, status and category, and score the holdout tickets.

    Unrated tickets are scored too, so that support can call those customers. Writes ``model``, ``scores`` and
    ``quality`` under ``out``.
    """
    out = out or new_scratch_path(spark, "low-csat")
    tickets_df = read_table(spark, source, "fact_support_tickets").withColumn(
        "is_low", F.col("csat_score") <= LOW_CSAT_THRESHOLD
    )
    LOW_CSAT_CLASSIFIER.train(
        tickets_df.filter(F.col("date") < holdout_start), "is_low", f"{out}/model"
    )

    scored_df = LOW_CSAT_CLASSIFIER.score(
        tickets_df.filter(F.col("date") >= holdout_start),
        f"{out}/model",
        "low_probability",
    )
    predictions_df = write_parquet(
        scored_df.select("ticket_id", "is_low", "low_probability"), f"{out}/scores"
    )
    write_json(
        evaluate_classifier(predictions_df, "is_low", "low_probability"),
        f"{out}/quality",
    )
    return predictions_df
