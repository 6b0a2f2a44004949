"""Example-based tests for error-prone business rules: boundaries, ties, gaps and differing metric definitions."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, day, make_source_tables
from tilth.measures import reports
from tilth.plans import customers, dashboard, fleet, sales, support, telemetry

NORTH_DIVISION = ("division_id division_name", [("n", "North")])


def test_empty_month_is_skipped_by_revenue_growth_but_zero_in_time_intelligence(spark):
    orders = [(None, 70), ("2025-01-10", 100), ("2025-03-10", 150)]
    source = make_source_tables(spark, fact_sales=("date total_amount_bdt", orders))
    assert [
        row.mom_growth_pct
        for row in sales.monthly_revenue_growth(spark, source).collect()
    ] == [None, None, 50.0]
    months = reports.time_intelligence(spark, source).orderBy("year_month").collect()
    assert [row.revenue_mom_pct for row in months[:3]] == [None, -100.0, None]
    assert [months[n].revenue_ytd for n in (0, 1, 2, 11, 12)] == [
        100,
        100,
        250,
        250,
        None,
    ]


def test_top_districts_breaks_ties_by_name(spark):
    orders = [
        ("Mill", "South", 5),
        ("Mill", "North", 5),
        (None, "North", 5),
        ("Ash", "North", None),
    ]
    source = make_source_tables(
        spark, fact_sales=("district_name division_name total_amount_bdt", orders)
    )
    assert_rows_equal(
        sales.top_districts(spark, source, count=1), [("Mill", "North", 1, Decimal(5))]
    )


def test_customer_without_orders_is_counted_with_null_revenue(spark):
    source = make_source_tables(
        spark,
        dim_customer=(
            "customer_id customer_segment signup_date",
            [("a", "small", "2025-02-20")],
        ),
    )
    assert_rows_equal(
        customers.segment_value(spark, source), [("small", 1, 0, None, None)]
    )
    assert_rows_equal(customers.signup_cohorts(spark, source), [("2025-02", 1, 0)])


def test_alert_rate_and_active_device_definitions_differ_by_report(spark):
    readings = [("2025-01-05", "n", "North", "b", True)] + [
        ("2025-02-05", "n", "North", "a", False)
    ] * 9
    source = make_source_tables(
        spark,
        dim_division=NORTH_DIVISION,
        fact_sales=("date", [("2025-02-01",)]),
        fact_iot_readings=(
            "date division_id division_name device_id alert_flag",
            readings,
        ),
    )
    assert telemetry.device_health(spark, source).first().alert_rate_pct == 10.0
    assert dashboard.division_summary(spark, source).first()[-2:] == (1, 50.0)
    assert {
        row.active_devices for row in reports.executive_cards(spark, source).collect()
    } == {2}
    assert {
        row.active_devices for row in dashboard.kpi_cards(spark, source).collect()
    } == {1}


def test_ph_deviation_of_exactly_two_is_not_an_outlier(spark):
    ph_values = [4.3, 4.29, 6.3, 6.3, 6.3, 8.3, 8.31, math.nan]
    readings = [
        (n, "2025-05-05", "North", "Mill", ph) for n, ph in enumerate(ph_values)
    ]
    columns = "reading_id date division_name district_name soil_ph"
    source = make_source_tables(
        spark, fact_iot_readings=(columns, readings + readings[:2] * 3)
    )
    outliers_df = telemetry.soil_ph_outliers(spark, source)
    assert_rows_equal(
        outliers_df.select("soil_ph", "deviation", "peer_readings"),
        [(4.29, -2.01, 7), (8.31, 2.01, 7)],
    )


def test_battery_increase_of_exactly_twenty_is_not_a_recharge(spark):
    levels = {
        "steady": [50.2, 12.2, 32.2],
        "recharged": [12.2, 32.3, 30.3, 25.3],
        "short": [40.0, 30.0, 90.0, 80.0],
    }
    readings = [
        (device, f"2025-01-0{n}", level)
        for device in levels
        for n, level in enumerate(levels[device], 1)
    ]
    readings_with_ids = [
        (reading_id, *reading) for reading_id, reading in enumerate(readings)
    ]
    source = make_source_tables(
        spark,
        fact_iot_readings=("reading_id device_id date battery_pct", readings_with_ids),
    )
    steady = ("steady", day("2025-01-01"), 3, 32.2, 9.0, 17.2 / 9)
    recharged = ("recharged", day("2025-01-02"), 3, 25.3, 3.5, 10.3 / 3.5)
    assert_rows_equal(fleet.battery_drain_rates(spark, source), [steady, recharged])


def test_seven_day_interval_is_not_a_gap_and_partial_week_is_not_scheduled(spark):
    readings = [(n, "d", f"2026-04-{n:02d}") for n in (1, 8, 22, 30)]
    source = make_source_tables(
        spark, fact_iot_readings=("reading_id device_id date", [*readings, readings[0]])
    )
    gaps_df = fleet.device_reporting_gaps(spark, source).select("last_seen", "gap_days")
    assert_rows_equal(gaps_df, [(day("2026-04-08"), 14), (day("2026-04-22"), 8)])
    assert_rows_equal(
        fleet.reading_schedule(spark, source).select("week_no", "readings"),
        [(0, 1), (1, 1), (2, 0), (3, 1)],
    )


def test_reading_schedule_counts_readings_within_week_boundaries(spark):
    days_by_device = {
        "busy": [1, 1, 3, 7, 15, 21, 21, 28, 29, 30],
        "fading": [9, 30],
        "late": [29, 30],
        None: [2],
    }
    device_dates = [
        (device, f"2026-04-{n:02d}")
        for device in days_by_device
        for n in days_by_device[device]
    ]
    readings = [
        (n, *reading)
        for n, reading in enumerate(
            [*device_dates, ("late", "2026-05-01"), ("busy", "2024-12-31")]
        )
    ]
    source = make_source_tables(
        spark,
        fact_iot_readings=("reading_id device_id date", [*readings, *readings[:3]]),
    )
    expected = [
        ("busy", 0, day("2026-04-01"), 4),
        ("busy", 1, day("2026-04-08"), 0),
        ("busy", 2, day("2026-04-15"), 3),
        ("busy", 3, day("2026-04-22"), 1),
        ("fading", 0, day("2026-04-09"), 1),
        ("fading", 1, day("2026-04-16"), 0),
        ("fading", 2, day("2026-04-23"), 0),
        ("late", 0, day("2026-04-29"), 2),
    ]
    assert_rows_equal(fleet.reading_schedule(spark, source), expected)


def test_entry_level_order_does_not_mask_later_deployment(spark):
    orders = [
        ("o1", "2025-01-01", "c", "mini"),
        ("o3", "2025-02-01", "c", "field"),
        ("o2", "2025-02-01", "c", "lab"),
    ]
    source = make_source_tables(
        spark,
        dim_product=(
            "product_id category",
            [("mini", "Entry"), ("field", "Mid"), ("lab", "Top")],
        ),
        fact_sales=("order_id date customer_id product_id", orders),
    )
    assert_rows_equal(
        fleet.device_deployments(spark, source).select("order_id", "has_nutrients"),
        [("o2", True)],
    )
    assert fleet.deployment_coverage(spark, source).agg(
        F.sum("reports_due"), F.sum("reports_met")
    ).first() == (64, 0)


def test_tickets_thirty_days_apart_belong_to_same_chain(spark):
    ticket_details = [
        ("t2", "2025-01-01", "Resolved"),
        ("t1", "2025-01-31", "Pending"),
        ("t3", "2025-01-31", None),
    ]
    tickets = [
        ("c", "App", *ticket)
        for ticket in [*ticket_details, ("t4", "2025-03-03", "Resolved")]
    ]
    source = make_source_tables(
        spark,
        fact_support_tickets=("customer_id category ticket_id date status", tickets),
    )
    expected_chain = (
        "t2",
        "c",
        "App",
        day("2025-01-01"),
        day("2025-01-31"),
        3,
        None,
        None,
    )
    assert_rows_equal(support.recurring_tickets(spark, source), [expected_chain])
