"""Estimate the effect of the UX overhaul, accounting for trend, seasonality, traffic mix and sampling error."""

import logging
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.dates import yearly_fourier_terms
from tilth.model.calendar import CALENDAR, Calendar
from tilth.operators.raking import fit_margins
from tilth.operators.regression import fit_least_squares
from tilth.operators.windows import group_total
from tilth.plans.traffic import read_calendar_traffic, traffic_sums
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import Source, write_json

log = logging.getLogger(__name__)

MIN_DAYS_PER_PERIOD = 10


def _filter_by_min_days(daily: DataFrame, key: str, metric_col: str) -> DataFrame:
    """Keep groups with at least ``MIN_DAYS_PER_PERIOD`` days of positive ``metric_col`` in both periods."""
    is_positive = F.col(metric_col) > 0
    is_post = F.col("is_post")
    min_days = F.least(
        *[
            group_total((is_positive & in_period).cast("int"), [key])
            for in_period in (~is_post, is_post)
        ]
    )
    return (
        daily.withColumn("_fewest", min_days)
        .where(F.col("_fewest") >= MIN_DAYS_PER_PERIOD)
        .drop("_fewest")
    )


def _valid_rate_traffic(
    spark: SparkSession, source: Source, calendar: Calendar
) -> DataFrame:
    is_valid = (
        F.col("channel").isNotNull()
        & (F.col("sessions") > 0)
        & (F.col("conversions") >= 0)
    )
    return read_calendar_traffic(spark, source, calendar).where(is_valid)


def launch_effect_regression(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate each division's step change in daily sessions at the cutover, net of trend and yearly seasonality.

    The model is a least-squares fit on log sessions, so the step change and growth are relative.
    """
    traffic = read_calendar_traffic(spark, source, calendar).where(
        F.col("division_name").isNotNull()
    )
    daily = traffic.groupBy("division_name", "date").agg(
        F.sum("sessions").alias("sessions")
    )
    daily = daily.where(F.col("sessions") > 0).withColumn("is_post", calendar.is_post())
    terms = {
        "growth": F.datediff("date", F.lit(calendar.start)),
        **yearly_fourier_terms(),
        "step": F.col("is_post").cast("int"),
    }
    design = _filter_by_min_days(daily, "division_name", "sessions").withColumns(
        {**terms, "level": F.log("sessions")}
    )
    return fit_least_squares(design, ["level"], list(terms), ["division_name"]).select(
        "division_name",
        F.col("observations").alias("days"),
        (F.expm1("level_fit.step") * 100).alias("launch_effect_pct"),
        F.col("level_fit.growth").alias("daily_log_growth"),
        "level_fit.r_squared",
    )


def conversion_lift_interval(
    spark: SparkSession,
    source: Source,
    seed: int = 42,
    redraws: int = 10_000,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return each channel's lift in pooled conversion rate, with a 95% bootstrap confidence interval.

    Whole days are resampled because sessions on the same day are not independent. Traffic is first aggregated by day
    in Spark, so the task that resamples a channel holds at most one row per calendar day.
    """

    def bootstrap_lift(pdf: pd.DataFrame) -> pd.DataFrame:
        channel = pdf["channel"].iloc[0]
        rng = np.random.default_rng([seed, zlib.crc32(channel.encode())])
        day_counts, rates, resampled_rates = [], [], []
        for _, period in pdf.sort_values("date").groupby("is_post"):
            sessions = period["sessions"].to_numpy()
            conversions = period["conversions"].to_numpy()
            indices = rng.integers(len(period), size=(redraws, len(period)))
            day_counts.append(len(period))
            rates.append(conversions.sum() / sessions.sum())
            resampled_rates.append(
                conversions[indices].sum(axis=1) / sessions[indices].sum(axis=1)
            )
        with np.errstate(divide="ignore", invalid="ignore"):
            bounds = np.nanquantile(
                resampled_rates[1] / resampled_rates[0], [0.025, 0.975]
            )
        lifts = [100 * (ratio - 1) for ratio in (rates[1] / rates[0], *bounds)]
        return pd.DataFrame([[channel, *day_counts, *lifts]])

    daily = (
        _valid_rate_traffic(spark, source, calendar)
        .groupBy("channel", "date")
        .agg(*traffic_sums())
    )
    daily = _filter_by_min_days(
        daily.withColumn("is_post", calendar.is_post()), "channel", "conversions"
    )
    schema = "channel string, pre_days long, post_days long, lift_pct double, lower_pct double, upper_pct double"
    return daily.groupBy("channel").applyInPandas(bootstrap_lift, schema)


def _is_confounded(cells: DataFrame) -> bool:
    """Check whether division and channel factors alone can reproduce a period effect, making it unidentifiable."""
    synthetic = cells.withColumns(
        {
            "exposure": F.lit(1),
            "observed": F.when(F.col("period") == "post", 2).otherwise(1),
        }
    )
    fitted = fit_margins(synthetic, ["division_name", "channel"]).cells
    return fitted.where(F.abs(F.col("fitted") - F.col("observed")) > 1e-6).isEmpty()


def _period_lift(fitted: DataFrame) -> float | None:
    """Return the percentage change between the period factors, or ``None`` if it is not identifiable."""
    positive_cells = fitted.where(
        (F.col("division_name_factor") > 0) & (F.col("channel_factor") > 0)
    )
    pre, post, has_direct_comparison = positive_cells.agg(
        *[
            F.max(F.when(F.col("period") == period, F.col("period_factor")))
            for period in ("pre", "post")
        ],
        F.count("*") > F.count_distinct("division_name", "channel"),
    ).first()
    if (
        not pre
        or post is None
        or (post > 0 and not has_direct_comparison and _is_confounded(positive_cells))
    ):
        return None
    return 100 * (post / pre - 1)


def mix_adjusted_conversion_lift(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Estimate conversion lift, adjusted for changes in the traffic mix across divisions and channels.

    Conversions are modeled as sessions multiplied by division, channel and period factors. The iteration count is
    written to ``out/fit_report``. Raises ``ConvergenceError`` if the fit does not converge.
    """
    factor_cols = ["division_name", "channel", "period"]
    traffic = _valid_rate_traffic(spark, source, calendar).where(
        F.col("division_name").isNotNull()
    )
    cells = (
        traffic.withColumn("period", calendar.period(("pre", "post")))
        .groupBy(factor_cols)
        .agg(*traffic_sums())
    )
    fit = fit_margins(
        cells.withColumns(
            {"exposure": F.col("sessions"), "observed": F.col("conversions")}
        ),
        factor_cols,
    )
    lift = F.lit(_period_lift(fit.cells)).cast("double").alias("adjusted_lift_pct")

    log.info("the mix adjustment converged in %d iterations", fit.iterations)
    report = fit.cells.agg(F.count("*").alias("cells")).select(
        "*", F.lit(fit.iterations).alias("iterations"), lift
    )
    write_json(report, f"{out or new_scratch_path(spark, 'mix-adjustment')}/fit_report")
    return fit.cells.select(
        *cells.columns, F.col("fitted").alias("fitted_conversions"), lift
    )
