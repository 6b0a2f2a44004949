"""Test statistical, approximate and randomized results against reference computations or their error bounds."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, day, load, make_source_tables
from tilth.cleaning import rehearsal
from tilth.cleaning.exports import approx_median_fill
from tilth.model.calendar import CALENDAR
from tilth.plans import attribution, telemetry
from tilth.plans.customers import weighted_division_assignment
from tilth.plans.sales import order_sample
from tilth.sources.tables import read_table


@pytest.fixture(params=["small", "rough"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_calendar_rows(folder, table_name):
    pdf = pd.read_parquet(f"{folder}/{table_name}.parquet")
    return pdf[pdf.date.between(CALENDAR.start, CALENDAR.end)].assign(
        post=lambda df: df.date >= CALENDAR.cutover
    )


def read_valid_traffic(folder):
    return read_calendar_rows(folder, "fact_web_traffic").query(
        "sessions > 0 and conversions >= 0"
    )


def read_repartitioned(spark, folder, table_name):
    return {table_name: read_table(spark, folder, table_name).repartition(5)}


def student_t_p_value(t, dof):
    """Return the two-sided p-value by numerically integrating the Student's t density, substituting x = t / u."""
    u = (np.arange(400_000) + 0.5) / 400_000
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * np.mean(
        np.exp(log_norm - (dof + 1) / 2 * np.log1p((t / u) ** 2 / dof)) * abs(t) / u**2
    )


def test_launch_effect_regression(spark, folder):
    traffic = read_calendar_rows(folder, "fact_web_traffic")
    daily_sessions = (
        traffic.groupby(["division_name", "date", "post"]).sessions.sum().reset_index()
    )
    expected = {}
    for division, group in daily_sessions[daily_sessions.sessions > 0].groupby(
        "division_name"
    ):
        if min(group.post.sum(), (~group.post).sum()) >= 10:
            dates = pd.to_datetime(group.date)
            log_sessions = np.log(group.sessions)
            angle = 2 * np.pi * dates.dt.dayofyear / 365.25
            elapsed_days = (dates - pd.Timestamp("2025-01-01")).dt.days
            design_matrix = np.column_stack(
                [
                    np.ones(len(group)),
                    elapsed_days,
                    np.sin(angle),
                    np.cos(angle),
                    group.post,
                ]
            )
            coefs, [rss], *_ = np.linalg.lstsq(design_matrix, log_sessions)
            stats = (
                len(group),
                100 * np.expm1(coefs[4]),
                coefs[1],
                1 - rss / len(group) / log_sessions.var(ddof=0),
            )
            expected[division] = pytest.approx(stats, rel=1e-9)
    assert {
        row[0]: row[1:]
        for row in attribution.launch_effect_regression(spark, folder).collect()
    } == expected


def test_bootstrap_interval_is_accurate_and_deterministic(spark, small):
    results = attribution.conversion_lift_interval(spark, small).collect()
    repartitioned = read_repartitioned(spark, small, "fact_web_traffic")
    assert set(results) == set(
        attribution.conversion_lift_interval(spark, repartitioned).collect()
    )
    daily_totals = (
        read_valid_traffic(small)
        .groupby(["channel", "post", "date"])[["conversions", "sessions"]]
        .sum()
    )
    rng = np.random.default_rng(0)
    assert len(results) == 7
    for row in results:
        periods = [
            daily_totals.loc[row.channel].loc[post].to_numpy() for post in (False, True)
        ]
        pre, post = (
            rng.multinomial(len(period), [1 / len(period)] * len(period), 20_000)
            @ period
            for period in periods
        )
        lower, upper = np.quantile(
            100 * (post[:, 0] / post[:, 1] / (pre[:, 0] / pre[:, 1]) - 1),
            [0.025, 0.975],
        )
        rates = [period[:, 0].sum() / period[:, 1].sum() for period in periods]
        assert row[1:4] == pytest.approx(
            (*map(len, periods), 100 * (rates[1] / rates[0] - 1))
        )
        assert row[4:] == pytest.approx((lower, upper), abs=(upper - lower) / 10)


def test_mix_adjustment_matches_marginal_totals_with_a_common_lift(spark, folder, out):
    fit = attribution.mix_adjusted_conversion_lift(spark, folder, out).toPandas()
    assert (
        fit.sessions.sum()
        == read_valid_traffic(folder)
        .dropna(subset=["division_name", "channel"])
        .sessions.sum()
    )
    for factor in ("division_name", "channel", "period"):
        totals = fit.groupby(factor)[["conversions", "fitted_conversions"]].sum()
        assert list(totals.fitted_conversions) == pytest.approx(
            list(totals.conversions), rel=1e-9
        )
    fit["rate"] = fit.fitted_conversions / fit.sessions
    rates = fit.pivot_table("rate", ["division_name", "channel"], "period")
    [lift] = set(fit.adjusted_lift_pct)
    assert (rates.post / rates.pre).dropna().to_numpy() == pytest.approx(1 + lift / 100)
    [report] = spark.read.json(f"{out}/fit_report").collect()
    assert (report.cells, report.adjusted_lift_pct) == (
        len(fit),
        lift,
    ) and 1 < report.iterations < 50


@pytest.mark.parametrize(
    ("cells", "lift"),
    [
        (
            [
                ("a", "x", 0, 900, 9),
                ("a", "y", 0, 100, 10),
                ("a", "x", 1, 100, 1),
                ("a", "y", 1, 900, 90),
            ],
            0.0,
        ),
        (
            [
                ("a", "x", 0, 100, 1),
                ("a", "y", 0, 100, 2),
                ("b", "x", 0, 100, 3),
                ("b", "y", 1, 100, 9),
            ],
            50.0,
        ),
        ([("a", "x", 0, 100, 5), ("a", "x", 1, 100, 0)], -100.0),
        ([("a", "x", 0, 100, 0), ("a", "x", 1, 100, 5)], None),
        ([("a", "x", 0, 100, 5), ("b", "x", 1, 100, 9)], None),
        ([("a", "x", 0, 100, 5), ("b", "x", 1, 100, 0)], None),
        ([("a", "x", 0, 100, 5)], None),
    ],
    ids=[
        "mix only",
        "indirect",
        "none after",
        "none before",
        "confounded",
        "silent newcomer",
        "one period",
    ],
)
def test_mix_adjusted_lift_is_null_unless_identifiable(spark, cells, lift):
    rows = [
        (division, channel, ("2025-01-01", "2026-01-01")[post], *totals)
        for division, channel, post, *totals in cells
    ]
    source = make_source_tables(
        spark,
        fact_web_traffic=("division_name channel date sessions conversions", rows),
    )
    lifts = [
        row.adjusted_lift_pct
        for row in attribution.mix_adjusted_conversion_lift(spark, source).collect()
    ]
    assert lifts == [pytest.approx(lift, abs=1e-7)] * len(cells)


def test_device_estimates_are_within_five_percent(spark, medium, out):
    readings = read_calendar_rows(medium, "fact_iot_readings").dropna(
        subset=["device_id", "division_id"]
    )
    readings = readings.assign(
        month=readings.date.astype(str).str[:7], any_month="All", anywhere="All"
    )
    exact_counts = {}
    for group_cols in [
        [month_col, division_col]
        for month_col in ("month", "any_month")
        for division_col in ("division_id", "anywhere")
    ]:
        exact_counts.update(
            {
                key: (len(ids), ids.nunique())
                for key, ids in readings.groupby(group_cols).device_id
            }
        )
    estimates = telemetry.approx_active_devices(spark, medium, out).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        key: (row_count, pytest.approx(device_count, rel=0.05, abs=2))
        for key, (row_count, device_count) in exact_counts.items()
    }
    assert_rows_equal(
        telemetry.estimate_devices(spark.read.parquet(f"{out}/device_sketches")),
        estimates,
    )


def test_device_estimates_ignore_duplicates_and_row_order(spark):
    base_df = make_source_tables(
        spark, fact_iot_readings=("date division_id", [("2025-06-01", "north")])
    )["fact_iot_readings"]
    readings_df = base_df.withColumn(
        "device_id",
        F.explode(F.sequence(F.lit(1), F.lit(50_000)).cast("array<string>")),
    )
    sources = [
        {"fact_iot_readings": df}
        for df in (readings_df, readings_df.union(readings_df).repartition(5))
    ]
    results = [
        row
        for source in sources
        for row in telemetry.approx_active_devices(spark, source).collect()
    ]
    [estimate] = {row.approx_devices for row in results}
    assert estimate == pytest.approx(50_000, rel=0.05)


def test_sensor_percentiles_are_within_one_percent_rank_error(spark, folder):
    sensor_cols = [
        "soil_moisture_pct",
        "soil_ph",
        "soil_temp_c",
        "air_humidity_pct",
        "battery_pct",
    ]
    readings = read_calendar_rows(folder, "fact_iot_readings").assign(
        month=lambda df: df.date.astype(str).str[:7]
    )
    unpivoted = readings.melt(["month", "division_name"], sensor_cols).dropna()
    groups = {
        key: values.to_numpy()
        for key, values in unpivoted.groupby(
            ["month", "division_name", "variable"]
        ).value
    }
    results = telemetry.approx_sensor_percentiles(spark, folder).collect()
    assert {row[:3]: row.value_count for row in results} == {
        key: len(values) for key, values in groups.items()
    }
    for row in results:
        values = groups[row[:3]]
        for q, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            assert (
                estimate in values
                and (values < estimate).mean() - 0.01
                <= q
                <= (values <= estimate).mean() + 0.01
            )


def test_approx_median_fill_imputes_only_missing_values(spark, folder, out):
    export = pd.read_parquet(f"{folder}/web_traffic_export.parquet")
    imputations = approx_median_fill(spark, folder, out).collect()
    written = pd.read_parquet(f"{out}/web_traffic_filled")
    assert (
        len(written) == len(export)
        and len(imputations) == 2 * export.division_name.nunique()
    )
    for division, column, present_count, missing_count, median in imputations:
        raw_values = (
            export[column][export.division_name == division].fillna("").str.strip()
        )
        values = (
            raw_values[raw_values.str.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?")]
            .astype(float)
            .to_numpy()
        )
        assert (present_count, missing_count) == (
            len(values),
            len(raw_values) - len(values),
        )
        if present_count:
            assert (
                median in values
                and max((values < median).mean(), (values > median).mean()) <= 0.505
            )
            assert sorted(written[column][written.division_name == division]) == sorted(
                [*values, *[median] * missing_count]
            )


def test_order_sample_has_exact_size_and_is_uniform_and_nested(spark, medium):
    columns = ("order_id", "date", "division_name", "total_amount_bdt")
    orders = {
        tuple(order[name] for name in columns) for order in load(medium, "fact_sales")
    }
    sample = set(map(tuple, order_sample(spark, medium).collect()))
    assert len(sample) == round(len(orders) / 100) and sample <= orders
    assert (
        set(
            map(
                tuple,
                order_sample(
                    spark,
                    read_repartitioned(spark, medium, "fact_sales"),
                    fraction=0.004,
                ).collect(),
            )
        )
        < sample
    )
    assert sample != set(map(tuple, order_sample(spark, medium, seed=3).collect()))
    for get_stratum in (lambda order: order[2], lambda order: str(order[1])[:7]):
        sample_counts = Counter(map(get_stratum, sample))
        for stratum, size in Counter(map(get_stratum, orders)).items():
            assert (
                abs(sample_counts[stratum] - size / 100)
                <= 5 * math.sqrt(size / 100) + 3
            )


def test_division_assignment_follows_traffic_weights(spark, medium):
    assignments = dict(weighted_division_assignment(spark, medium).collect())
    assert set(assignments) == {
        customer["customer_id"] for customer in load(medium, "dim_customer")
    }
    weights = {
        division["division_id"]: division["traffic_weight"]
        for division in load(medium, "dim_division")
    }
    counts = Counter(assignments.values())
    assert set(counts) == {
        division for division, weight in weights.items() if weight > 0
    }
    for division, weight in weights.items():
        expected = len(assignments) * weight / sum(weights.values())
        assert abs(counts[division] - expected) <= 5 * math.sqrt(expected) + 3


def test_defect_injection_uses_exact_rates_and_preserves_other_values(spark, folder):
    traffic_by_id = {row["traffic_id"]: row for row in load(folder, "fact_web_traffic")}
    dirty_rows = rehearsal.defect_injection(spark, folder).collect()
    assert_rows_equal(
        rehearsal.defect_injection(
            spark, read_repartitioned(spark, folder, "fact_web_traffic")
        ),
        dirty_rows,
    )

    defects_by_id = {
        row.traffic_id: row.defects.split(",") if row.defects else []
        for row in dirty_rows
    }
    defect_percents = {
        "lower": 15,
        "pad": 10,
        "no_bounce": 4,
        "no_duration": 3,
        "placeholder": 1,
        "duplicate": 1,
    }
    dates = np.array([row["date"].toordinal() for row in traffic_by_id.values()])
    for defect, percent in defect_percents.items():
        affected_dates = [
            traffic_by_id[traffic_id]["date"].toordinal()
            for traffic_id, defects in defects_by_id.items()
            if defect in defects
        ]
        assert len(affected_dates) == len(traffic_by_id) * percent // 100
        assert abs(
            np.mean(affected_dates) - dates.mean()
        ) <= 5 * dates.std() / math.sqrt(len(affected_dates))

    expected = []
    for traffic_id, row in traffic_by_id.items():
        defects, channel = [
            defect for defect in defect_percents if defect in defects_by_id[traffic_id]
        ], row["channel"]
        if channel is not None:
            channel = (" {}  " if "pad" in defects else "{}").format(
                channel.lower() if "lower" in defects else channel
            )
        bounce_rate = None if "no_bounce" in defects else row["bounce_rate_pct"]
        duration = None if "no_duration" in defects else row["avg_session_duration_sec"]
        conversions = (
            "N/A"
            if "placeholder" in defects
            else None if row["conversions"] is None else str(row["conversions"])
        )
        for copy_number in (1, 2) if "duplicate" in defects else (1,):
            expected.append(
                (
                    traffic_id,
                    copy_number,
                    row["date"],
                    channel,
                    bounce_rate,
                    duration,
                    conversions,
                    ",".join(defects),
                )
            )
    assert_rows_equal(dirty_rows, expected)


def test_cleaning_rehearsal_restores_spellings_and_dates_and_reports_imputation_error(
    spark,
):
    ids = range(200)
    source = make_source_tables(
        spark,
        dim_district=("district_name division_name", [("McMill", "North")]),
        dim_customer=(
            "customer_id district_name division_name",
            [(str(n), "McMill", "North") for n in ids],
        ),
        fact_sales=(
            "order_id date quantity",
            [(str(n), day("2025-03-04"), 2) for n in ids],
        ),
        fact_web_traffic=(
            "traffic_id division_name channel bounce_rate_pct sessions conversion_rate_pct conversions",
            [(n, "North", "SMS Campaign", 40.0, 100, 2.0, 5) for n in ids],
        ),
    )
    scores = {
        row.defect: row[3:]
        for row in rehearsal.cleaning_rehearsal(spark, source).collect()
    }
    assert scores == {
        **{
            "lower": (30, 30, None),
            "pad": (20, 20, None),
            "no_bounce": (8, 8, 0.0),
            "placeholder": (2, 0, 3.0),
        },
        **{
            "day_first": (40, 40, None),
            "negative": (1, 1, 0.0),
            "no_division": (6, 6, None),
            "upper": (16, 16, None),
        },
        "duplicate": (2, 2, None),
    }
