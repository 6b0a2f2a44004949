"""Daily session forecasting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.dates import yearly_fourier_terms
from tilth.functions.numeric import zero_if_null
from tilth.model.calendar import CALENDAR, Calendar
from tilth.operators.joins import attach_totals, drill_across, merge_aggregates
from tilth.operators.regression import predicted_value, fit_least_squares
from tilth.plans.traffic import read_calendar_traffic
from tilth.sources.scratch import materialize, new_scratch_path
from tilth.sources.tables import Source, read_table, write_json, write_parquet

# Lookback window before the forecast start, used to estimate each division's market share.
SHARE_WINDOW_DAYS = 120

# Market forecasts are clipped to the observed range plus or minus this margin, on the log scale.
MAX_EXTRAPOLATION = 0.5


def _build_features(calendar: Calendar) -> dict[str, Column]:
    weekday_dummies = {
        f"weekday_{day}": (F.weekday("date") == day).cast("int") for day in range(1, 7)
    }
    trend = F.datediff("date", F.lit(calendar.start))
    return {
        "step": calendar.is_post().cast("int"),
        **weekday_dummies,
        "growth": trend,
        **yearly_fourier_terms(),
    }


def _fit_market_model(history_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Fit log total sessions across divisions and return one row of coefficients. Zero-session days are excluded."""
    market_df = (
        history_df.groupBy("date")
        .agg(F.log(F.sum("actual_sessions")).alias("level"))
        .dropna()
    )
    features = _build_features(calendar)
    bounds_df = market_df.agg(
        F.min("level").alias("lowest"), F.max("level").alias("highest")
    )
    return merge_aggregates(
        [
            fit_least_squares(
                market_df.withColumns(features), ["level"], list(features)
            ),
            bounds_df,
        ]
    )


def _with_market_forecast(
    daily_df: DataFrame, model_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add a ``market`` column with the predicted total sessions across all divisions."""
    features = _build_features(calendar)
    lower_bound = F.col("lowest") - MAX_EXTRAPOLATION
    upper_bound = F.col("highest") + MAX_EXTRAPOLATION
    log_sessions = F.least(
        F.greatest(predicted_value("level", list(features)), lower_bound), upper_bound
    )
    return attach_totals(daily_df.withColumns(features), model_df).select(
        *daily_df.columns, F.exp(log_sessions).alias("market")
    )


def daily_sessions_forecast(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Forecast each division's daily sessions for the calendar's last month, training on the preceding months.

    Per-division series are noisy, so trend, seasonality, weekday effects and the post-overhaul level shift are fitted
    once on the market total. That forecast is allocated by each division's recent median share, which is robust to
    spikes and outages. The model is written to ``out/model``, and ``out/errors`` compares the forecast with a naive
    baseline of the previous month's mean.
    """
    out = out or new_scratch_path(spark, "forecast")
    forecast_start = calendar.end.replace(day=1)
    in_horizon = F.col("date") >= forecast_start
    keys = ["division_id", "date"]
    spine_df = read_table(spark, source, "dim_division").select(
        "division_id", F.explode(calendar.days()).alias("date")
    )
    actuals_df = (
        read_calendar_traffic(spark, source, calendar)
        .groupBy(keys)
        .agg(F.sum("sessions").alias("actual_sessions"))
    )
    daily_df = materialize(drill_across(spine_df, [actuals_df], keys).fillna(0))

    model_df = write_parquet(
        _fit_market_model(daily_df.filter(~in_horizon), calendar), f"{out}/model"
    )
    daily_df = _with_market_forecast(daily_df, model_df, calendar)
    actual = F.col("actual_sessions")
    in_baseline_window = F.col("date") >= F.add_months(F.lit(forecast_start), -1)
    division_stats_df = (
        daily_df.filter(
            ~in_horizon
            & (F.col("date") >= forecast_start - timedelta(SHARE_WINDOW_DAYS))
        )
        .groupBy("division_id")
        .agg(
            F.median(actual / F.col("market")).alias("share"),
            F.avg(F.when(in_baseline_window, actual)).alias("baseline"),
        )
    )
    predicted = F.greatest(
        zero_if_null(F.col("share") * F.col("market")), F.lit(0.0)
    ).alias("forecast_sessions")
    forecast_df = (
        daily_df.filter(in_horizon)
        .join(division_stats_df, "division_id", "left")
        .select(*keys, actual, predicted, "baseline")
    )
    forecast_df = write_parquet(forecast_df, f"{out}/forecast")

    errors_df = forecast_df.groupBy("division_id").agg(
        F.sum(F.abs(actual - F.col("forecast_sessions"))).alias("forecast_abs_error"),
        F.sum(F.abs(actual - F.col("baseline"))).alias("baseline_abs_error"),
    )
    write_json(errors_df, f"{out}/errors")
    return forecast_df.drop("baseline")
