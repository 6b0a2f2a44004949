"""Test the models for holdout accuracy, label leakage, and handling of dirty and empty tables."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, day, run_sql, make_source_tables
from tilth.learning.clusters import assign_soil_profiles, soil_profile_clusters
from tilth.learning.forecast import daily_sessions_forecast
from tilth.learning.modelling import HOLDOUT_START
from tilth.learning.nutrients import nutrient_estimation
from tilth.learning.predictions import low_csat_prediction, next_alert_prediction
from tilth.model.calendar import CALENDAR
from tilth.model.rules import NUTRIENTS
from tilth.sources.tables import read_star_tables, read_table


def roc_area(labels, scores):
    is_labeled = labels.notna()
    is_positive = labels[is_labeled].astype(bool)
    ranks = scores[is_labeled].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def override_fact_columns(spark, data_dir, table_name, start_date, **overrides):
    """Return the star schema tables with the given columns of one fact table overwritten from `start_date` onward."""
    tables = read_star_tables(spark, data_dir)
    column_exprs = {
        column: F.when(F.col("date") >= start_date, value).otherwise(F.col(column))
        for column, value in overrides.items()
    }
    return {**tables, table_name: tables[table_name].withColumns(column_exprs)}


def assert_same_predictions(left_df, right_df, key_cols, value_col):
    left_by_key, right_by_key = (
        dict(df.select(F.concat_ws("/", *key_cols), value_col).collect())
        for df in (left_df, right_df)
    )
    assert left_by_key and left_by_key == pytest.approx(right_by_key, abs=1e-6)


def test_next_alert_model_meets_holdout_auc_threshold(spark, small, out):
    scores = next_alert_prediction(spark, small, out).toPandas()
    auc = roc_area(scores.next_alert, scores.alert_probability)
    assert auc >= 0.8
    assert spark.read.json(f"{out}/quality").first().roc_area == pytest.approx(
        auc, abs=1e-3
    )


def test_next_alert_labels_match_sql_without_leakage(spark, rough):
    scores_df = next_alert_prediction(spark, rough)
    _, expected = run_sql(
        rough,
        """SELECT reading_id, device_id, lead(alert_flag) OVER (PARTITION BY device_id ORDER BY date, reading_id)
           FROM (SELECT DISTINCT * FROM fact_iot_readings)
           WHERE device_id IS NOT NULL AND date BETWEEN '2026-02-01' AND '2026-04-30'""",
    )
    assert_rows_equal(
        scores_df.where("alert_probability BETWEEN 0 AND 1").drop("alert_probability"),
        expected,
    )

    cutoff_date = day("2026-03-01")
    rescored_df = next_alert_prediction(
        spark,
        override_fact_columns(
            spark, rough, "fact_iot_readings", cutoff_date, alert_flag=True
        ),
    )
    pre_cutoff_df = read_table(spark, rough, "fact_iot_readings").where(
        F.col("date") < cutoff_date
    )
    pre_cutoff_scores = [
        df.join(pre_cutoff_df, "reading_id", "left_semi")
        for df in (scores_df, rescored_df)
    ]
    assert_same_predictions(*pre_cutoff_scores, ["reading_id"], "alert_probability")


def test_low_csat_model_meets_holdout_auc_threshold(spark, medium):
    scores = low_csat_prediction(spark, medium).toPandas()
    assert roc_area(scores.is_low, scores.low_probability) >= 0.8


def test_low_csat_scores_every_holdout_ticket_without_leakage(spark, rough):
    scores_df = low_csat_prediction(spark, rough)
    holdout_sql = "SELECT ticket_id, csat_score <= 2 FROM fact_support_tickets WHERE date >= '2026-02-01'"
    _, expected = run_sql(rough, holdout_sql)
    assert_rows_equal(
        scores_df.where("low_probability BETWEEN 0 AND 1").drop("low_probability"),
        expected,
    )
    rescored_df = low_csat_prediction(
        spark,
        override_fact_columns(
            spark, rough, "fact_support_tickets", HOLDOUT_START, csat_score=1
        ),
    )
    assert_same_predictions(scores_df, rescored_df, ["ticket_id"], "low_probability")


def test_classifier_without_training_data_predicts_one_half(spark):
    source = make_source_tables(
        spark, fact_support_tickets=("ticket_id date", [("t", "2026-03-01")])
    )
    assert_rows_equal(low_csat_prediction(spark, source), [("t", None, 0.5)])


def test_nutrient_estimates_beat_training_mean_baseline(spark, small, out):
    readings = pd.read_parquet(f"{small}/fact_iot_readings.parquet").drop_duplicates(
        "reading_id"
    )
    top_tier_models = (
        pd.read_parquet(f"{small}/dim_product.parquet")
        .query("category == 'Top'")
        .device_model
    )
    readings = readings[readings.date.between(CALENDAR.start, CALENDAR.end)]
    measured = readings[readings.device_model.isin(top_tier_models)].dropna(
        subset=list(NUTRIENTS)
    )
    estimates = nutrient_estimation(spark, small, out).toPandas()
    assert sorted(estimates.reading_id) == sorted(
        readings.reading_id[readings.date >= HOLDOUT_START]
    )

    holdout = measured.merge(estimates)
    assert holdout.is_measured.all() and len(holdout) == estimates.is_measured.sum()
    reported_rmse = {
        row.nutrient: row.rmse for row in spark.read.json(f"{out}/quality").collect()
    }
    for nutrient in NUTRIENTS:
        training_mean = measured[nutrient][measured.date < HOLDOUT_START].mean()
        predictions = (holdout[nutrient.replace("ppm", "estimate")], training_mean)
        rmse, baseline_rmse = (
            np.sqrt(((holdout[nutrient] - prediction) ** 2).mean())
            for prediction in predictions
        )
        assert rmse <= 0.75 * baseline_rmse and reported_rmse[
            nutrient
        ] == pytest.approx(rmse)


def test_nutrient_estimates_are_finite_and_non_negative_without_leakage(spark, rough):
    estimates_df = nutrient_estimation(spark, rough)
    values = estimates_df.toPandas().filter(like="estimate").to_numpy()
    assert np.isfinite(values).all() and (values >= 0).all()
    reestimated_df = nutrient_estimation(
        spark,
        override_fact_columns(
            spark, rough, "fact_iot_readings", HOLDOUT_START, nitrogen_ppm=1.0
        ),
    )
    assert_same_predictions(
        estimates_df, reestimated_df, ["reading_id"], "nitrogen_estimate"
    )


def compute_kmeans_cost(points, rng):
    centroids = rng.choice(points, 5, replace=False)
    for _ in range(50):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances.argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=1).sum()


def test_soil_profile_clusters_are_near_optimal_converged_and_deterministic(
    spark, small, out
):
    clustered_df = soil_profile_clusters(spark, small, out)
    devices = clustered_df.toPandas().set_index("device_id").sort_index()
    feature_cols = ["mean_moisture", "mean_ph", "mean_temp"]
    readings = pd.read_parquet(f"{small}/fact_iot_readings.parquet").drop_duplicates(
        "reading_id"
    )
    means = (
        readings.groupby("device_id")[["soil_moisture_pct", "soil_ph", "soil_temp_c"]]
        .mean()
        .dropna()
    )
    assert devices[feature_cols].to_numpy() == pytest.approx(
        means.to_numpy(), rel=1e-12
    )

    points = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    centroids = pd.DataFrame(points).groupby(devices.cluster_id.to_numpy()).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids[1].is_monotonic_increasing
    )
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert devices.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), devices.cluster_id]
    )
    assert (distances.argmin(axis=1) == devices.cluster_id).mean() >= 0.99
    rng = np.random.default_rng(0)
    assert (devices.distance**2).sum() <= 1.1 * min(
        compute_kmeans_cost(points, rng) for _ in range(30)
    )

    repartitioned_df = read_table(spark, small, "fact_iot_readings").repartition(5)
    assert_rows_equal(
        soil_profile_clusters(spark, {"fact_iot_readings": repartitioned_df}),
        clustered_df,
    )
    assigned_df = assign_soil_profiles(repartitioned_df, out).select(
        "device_id", "cluster_id"
    )
    assert_rows_equal(assigned_df, zip(devices.index, distances.argmin(axis=1)))


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_soil_profiles(spark, distinct):
    rows = [(n, f"d{n}", 30.0, 5.0 + min(n, distinct - 1), 20.0) for n in range(300)]
    source = make_source_tables(
        spark,
        fact_iot_readings=(
            "reading_id device_id soil_moisture_pct soil_ph soil_temp_c",
            rows,
        ),
    )
    assert {
        row.cluster_id for row in soil_profile_clusters(spark, source).collect()
    } == set(range(min(distinct, 5)))


@pytest.mark.parametrize(
    ("dataset", "allowed"),
    [("tiny", 1.2), ("small", 1.2), ("rough", 1.2), ("medium", 0.8)],
)
def test_forecast_error_is_bounded_relative_to_previous_month_baseline(
    spark, request, out, dataset, allowed
):
    data_dir = request.getfixturevalue(dataset)
    traffic = pd.read_parquet(f"{data_dir}/fact_web_traffic.parquet")
    forecast = daily_sessions_forecast(spark, data_dir, out).toPandas()
    daily_sessions = traffic.groupby(["division_id", "date"]).sessions.sum()
    assert list(forecast.actual_sessions) == [
        daily_sessions.get(key, 0) for key in zip(forecast.division_id, forecast.date)
    ]
    assert len(forecast) == 9 * 30 and np.isfinite(forecast.forecast_sessions).all()

    in_march = traffic.date.between(day("2026-03-01"), day("2026-03-31"))
    march_mean = traffic[in_march].groupby("division_id").sessions.sum() / 31
    baseline_error = (
        (forecast.actual_sessions - forecast.division_id.map(march_mean).fillna(0))
        .abs()
        .sum()
    )
    forecast_error = (forecast.actual_sessions - forecast.forecast_sessions).abs().sum()
    assert forecast_error <= allowed * baseline_error
    reported_errors = (
        spark.read.json(f"{out}/errors")
        .agg(F.sum("forecast_abs_error"), F.sum("baseline_abs_error"))
        .first()
    )
    assert tuple(reported_errors) == pytest.approx((forecast_error, baseline_error))


def test_forecast_learns_weekly_seasonality_and_level_shift_without_leakage(spark):
    dates = [CALENDAR.start + timedelta(n) for n in range(CALENDAR.day_count)]
    expected = {
        date: (50 if date.weekday() == 4 else 100)
        * (2 if date >= CALENDAR.cutover else 1)
        for date in dates
    }
    traffic = [
        (date, "busy", sessions if date < day("2026-04-01") else 7)
        for date, sessions in expected.items()
    ]
    source = make_source_tables(
        spark,
        dim_division=("division_id", [("busy",), ("idle",)]),
        fact_web_traffic=("date division_id sessions", traffic),
    )
    for row in daily_sessions_forecast(spark, source).collect():
        assert row.forecast_sessions == pytest.approx(
            expected[row.date] if row.division_id == "busy" else 0
        )


@pytest.mark.parametrize(
    "model",
    [
        next_alert_prediction,
        low_csat_prediction,
        nutrient_estimation,
        soil_profile_clusters,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty, model):
    assert model(spark, empty).collect() == []


def test_empty_traffic_returns_zero_forecast(spark, empty):
    assert {row[2:] for row in daily_sessions_forecast(spark, empty).collect()} == {
        (0, 0.0)
    }
