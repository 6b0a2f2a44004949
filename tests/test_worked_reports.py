"""Tests for reports and audits on small synthetic datasets with hand-calculated expected values."""

import math
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, day, make_source_tables
from tilth.cleaning import profiling, rehearsal, validation
from tilth.measures import reports
from tilth.model.rules import LARGE_FARM, SMALLHOLDER
from tilth.plans import customers, fleet, support, telemetry

READING_COLUMNS = "reading_id date division_id customer_id device_id soil_moisture_pct soil_ph alert_flag"


@pytest.fixture(scope="module")
def star(spark):
    return make_source_tables(
        spark,
        dim_division=(
            "division_id division_name agri_intensity",
            [("n", "North", "High"), ("s", "South", "Low")],
        ),
        dim_product=("product_id category", [("top", "Top"), ("basic", "Entry")]),
        dim_customer=(
            "customer_id customer_segment acquisition_channel signup_date",
            [
                ("a", SMALLHOLDER, "Fair", "2026-02-20"),
                ("b", SMALLHOLDER, None, "2026-02-01"),
                ("c", LARGE_FARM, "Fair", "2024-12-31"),
            ],
        ),
        fact_sales=(
            "order_id date division_id customer_id product_id quantity total_amount_bdt",
            [
                ("1", "2026-02-10", "n", "a", "top", 1, 100),
                ("2", "2026-04-05", "n", "a", "basic", 2, 20),
                ("3", "2025-06-01", "s", "c", "top", 3, 300),
                ("4", None, "x", "stranger", None, None, 4),
            ],
        ),
        fact_web_traffic=(
            "date division_id sessions conversions bounce_rate_pct",
            [
                ("2026-02-01", "n", 90, 2, 10.0),
                ("2026-02-02", "n", 10, 3, 30.0),
                ("2024-12-01", "s", 100, 0, math.nan),
            ],
        ),
        fact_iot_readings=(
            READING_COLUMNS,
            [
                *[(1, "2026-02-11", "n", "a", "d1", 10.0, 5.0, True)] * 2,
                (2, "2026-02-18", "n", "a", "d1", 40.0, math.nan, None),
                (3, "2026-03-04", "s", "a", "d1", None, 8.0, False),
                (4, "2026-03-04", "s", None, "d2", None, None, False),
            ],
        ),
        fact_support_tickets=(
            "date division_id customer_id category resolution_time_hrs status csat_score",
            [
                ("2026-02-10", "n", "a", "Installation", 2.0, "Resolved", 5),
                ("2026-03-12", "n", "a", "Installation", 4.0, "resolved", None),
                ("2025-07-02", "s", "c", "Installation", 12.0, "Pending", 2),
                ("2025-07-02", None, None, None, 6.0, "Resolved", None),
            ],
        ),
    )


def test_measure_cube(spark, star):
    cells = {row[:2]: row[2:] for row in reports.measure_cube(spark, star).collect()}
    assert len(cells) == 3 * 17
    assert cells["North", "2026-02"] == (
        100,
        1,
        1,
        100,
        100,
        5,
        5,
        20,
        1,
        200 / 3,
        20,
        5,
        1,
        2,
        5,
    )
    assert cells["All", "All"] == (
        424,
        4,
        6,
        106,
        200,
        5,
        2.5,
        20,
        2,
        40,
        20,
        6,
        4,
        6,
        3.5,
    )
    assert cells["South", "All"] == (
        300,
        1,
        3,
        300,
        100,
        0,
        0,
        None,
        2,
        0,
        None,
        8,
        1,
        12,
        2,
    )
    assert cells["South", "2026-02"] == (None,) * 15


def test_sliced_measures(spark, star):
    expected = [
        ("none", 424, 4, 200, 2, 4, 3, 424 / 3),
        ("season", 100, 1, 100, 1, 1, 3, 100 / 3),
        ("intensity", 120, 2, 100, 1, 2, 3, 40.0),
        ("tier", 400, 2, 200, 2, 4, 3, 400 / 3),
        ("segment", 120, 2, 200, 1, 2, 2, 60.0),
        ("combined", 100, 1, 100, 1, 1, 2, 50.0),
    ]
    assert_rows_equal(reports.sliced_measures(spark, star), expected)


def test_customer_value_slices(spark, star):
    cells = {
        (row.selection, row.member): row[3:]
        for row in reports.customer_value_slices(spark, star).collect()
    }
    assert len(cells) == 3 * 4
    fair_channel_cells = [
        cells[selection, "Fair"] for selection in ("All", "North", "South")
    ]
    assert fair_channel_cells == [(2, 420, 210), (2, 120, 60), (2, 300, 150)]
    assert (cells["South", SMALLHOLDER], cells["All", None]) == (
        (2, None, None),
        (1, None, None),
    )


def test_support_overview_and_per_division_page(spark, star):
    overall = [
        (True, None, 4, 50.0, 6.0, 9.0, 3.0, 200 / 3),
        (False, "Installation", 3, 100 / 3, 6.0, 12.0, 3.0, 75.0),
    ]
    overall.append((False, None, 1, 100.0, 6.0, 6.0, None, 100.0))
    assert_rows_equal(reports.support_overview(spark, star), overall)
    page_df = reports.support_page(spark, star)
    assert_rows_equal(page_df.filter("selection = 'All'").drop("selection"), overall)
    assert_rows_equal(
        page_df.filter("selection = 'North' AND is_total"),
        [("North", True, None, 2, 50.0, 3.0, None, 3.0, None)],
    )


def test_cohort_retention(spark, star):
    months = [
        (0, 2, 1, 50.0, 100, 100),
        (1, 2, 0, 0.0, 0, 100),
        (2, 2, 1, 50.0, 20, 120),
    ]
    assert_rows_equal(
        customers.cohort_retention(spark, star),
        [("2026-02", *month) for month in months],
    )


def test_onboarding_counts_tickets_through_day_30(spark, star):
    expected = [
        ("Post-Process Fix", "Top", 1, 2, 1, 100.0, 3.0),
        ("Pre-Process Fix", "Top", 1, 0, 0, 0.0, None),
    ]
    assert_rows_equal(support.onboarding_impact(spark, star), expected)


def test_customer_360(spark, star):
    expected = [
        (
            "a",
            SMALLHOLDER,
            2,
            120,
            day("2026-02-10"),
            day("2026-04-05"),
            1,
            3,
            1,
            2,
            5.0,
        ),
        ("b", SMALLHOLDER, 0, 0, None, None, 0, 0, 0, 0, None),
        (
            "c",
            LARGE_FARM,
            1,
            300,
            day("2025-06-01"),
            day("2025-06-01"),
            0,
            0,
            0,
            1,
            2.0,
        ),
    ]
    assert_rows_equal(customers.customer_360(spark, star), expected)


def test_deployment_coverage_distinguishes_inactive_from_intermittent_devices(spark):
    orders = [("1", "2024-12-28", "dead", "top"), ("2", "2025-01-10", "patchy", "top")]
    readings = [
        ("dead", "2024-12-27"),
        ("patchy", "2025-02-07"),
        ("patchy", "2025-02-13"),
    ]
    source = make_source_tables(
        spark,
        dim_product=("product_id category", [("top", "Top")]),
        fact_sales=("order_id date customer_id product_id", orders),
        fact_iot_readings=("customer_id date", readings),
    )
    coverage_df = (
        fleet.deployment_coverage(spark, source)
        .filter("year_month < '2025-03'")
        .drop("division_name")
    )
    assert_rows_equal(
        coverage_df, [("2025-01", 8, 0, 0.0, 2, 1), ("2025-02", 8, 1, 12.5, 2, 1)]
    )


def test_telemetry_monthly_rounds_half_to_even(spark):
    rows = [
        ("2000-01-01", "North", "a", 10.1, 6.12, True),
        ("2000-01-31", "North", "a", 10.2, 6.13, False),
    ]
    rows += [
        ("2000-01-09", "north", "a", math.nan, None, None),
        ("2000-01-09", None, "b", 1.0, 1.0, True),
    ]
    columns = "date division_name device_id soil_moisture_pct soil_ph alert_flag"
    source = make_source_tables(spark, fact_iot_readings=(columns, rows))
    expected = [
        ("2000-01", "North", 10.2, 6.12, None, 50.0, 1),
        ("2000-01", "north", None, None, None, None, 1),
    ]
    assert_rows_equal(telemetry.telemetry_monthly(spark, source), expected)


def test_order_amount_audit(spark):
    orders = [
        ("fine", 3, 333, 5, "949.05"),
        ("over", 3, 333, 5, "949.06"),
        ("under", 1, 100, 0, -100),
    ]
    orders += [("open", 0, 100, 0, None), ("unknown", 1, 100, None, None)]
    source = make_source_tables(
        spark,
        fact_sales=(
            "order_id quantity unit_price_bdt discount_pct total_amount_bdt",
            orders,
        ),
    )
    expected = [
        ("over", Decimal("949.06"), Decimal("949.05"), Decimal("0.01"), "overbilled"),
        ("under", -100, 100, -200, "underbilled"),
        ("open", None, 0, None, "not_billed"),
        ("unknown", None, None, None, "not_computable"),
    ]
    assert_rows_equal(validation.order_amount_audit(spark, source), expected)


def test_export_type_inference(spark):
    rows = [
        (" 7 ", "9" * 19, "2024-02-29", "+4"),
        ("-3", "1", "n/a", "2025-02-29"),
        ("NaN", None, "", "1."),
    ]
    source = make_source_tables(
        spark, sales_export=("quantity total_amount_bdt date discount_pct", rows)
    )
    inferred_df = profiling.export_type_inference(spark, source).filter(
        "dataset = 'sales_export'"
    )
    profiles = {row.column_name: row[2:] for row in inferred_df.collect()}
    assert profiles["quantity"] == (1, 2, 0, 0, 0, "bigint")
    assert profiles["total_amount_bdt"] == (1, 1, 1, 0, 0, "double")
    assert profiles["date"] == (2, 0, 0, 1, 0, "date")
    assert (profiles["discount_pct"], profiles["channel"]) == (
        (0, 0, 0, 0, 3, "string"),
        (3, 0, 0, 0, 0, "string"),
    )


def test_validation_writes_changed_and_unchanged_readings_without_duplicates(
    spark, out
):
    rows = [
        (1, "a", 6.5, 30.0, "None", False),
        *[(2, "b", 14.0, math.nan, "None", False)] * 2,
    ]
    columns = "reading_id device_id soil_ph soil_moisture_pct alert_type alert_flag"
    source = make_source_tables(spark, fact_iot_readings=(columns, rows))
    assert_rows_equal(
        validation.sensor_range_validation(spark, source, out),
        [(2, "soil_ph", "b", 14.0, 8.5)],
    )
    bounded_df = spark.read.parquet(f"{out}/bounded_readings")
    assert bounded_df.columns == source["fact_iot_readings"].columns
    assert_rows_equal(
        bounded_df.select(columns.split()),
        [rows[0], (2, "b", 8.5, None, "None", False)],
    )

    assert validation.alert_reclassification(spark, source, out).count() == 1
    classified_df = spark.read.parquet(f"{out}/classified_readings").select(
        *columns.split(), "new_type", "new_flag"
    )
    assert_rows_equal(
        classified_df,
        [(*rows[0], "None", False), (*rows[1], "Soil pH Out of Range", True)],
    )


def test_repair_scores_zero_when_duplicates_remain(spark):
    defects = [rehearsal.Defect("duplicate", 0.5)]
    scores = rehearsal.score_repair(
        spark.range(10), "id", defects, lambda df: df, seed=1
    )
    assert_rows_equal(scores, [("duplicate", None, 5, 0, None)])
