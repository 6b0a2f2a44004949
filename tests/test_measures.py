"""Test ad hoc measure queries: filter propagation to fact tables, and measures that override their filter context."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, day, run_sql, make_source_tables
from tilth.measures import expected_sql as sql
from tilth.measures import reports
from tilth.measures.definitions import MEASURES
from tilth.measures.requests import adhoc_measure_query, compare_slices
from tilth.session import map_concurrently

DIVISION = "dim_division.division_name"
MONTH = "dim_date.year_month"


@pytest.fixture(scope="module")
def ask(spark):
    source = make_source_tables(
        spark,
        dim_division=(
            "division_id division_name agri_intensity",
            [
                ("n", "North", "High"),
                ("s", "South", "High"),
                ("e", "East", "Low"),
                ("w", "West", "Low"),
            ],
        ),
        fact_support_tickets=(
            "date resolution_time_hrs",
            [("2025-06-01", 8.0), ("2025-12-01", 7.0), ("2026-02-01", 5.0)],
        ),
        dim_district=(
            "district_id district_name division_name",
            [("1", "Mill", "North"), ("2", "Mill", "South")],
        ),
        dim_product=("product_id category", [("p", "Top"), ("q", "Entry")]),
        dim_customer=(
            "customer_id customer_segment",
            [("a", "small"), ("b", "large"), ("c", "large")],
        ),
        fact_sales=(
            "date division_id division_name district_name product_id customer_id total_amount_bdt",
            [
                ("2025-10-31", "n", "North", "Mill", "p", "a", 40),
                ("2025-12-10", "s", "South", "Mill", "q", "b", 40),
                ("2026-01-05", "e", "East", None, "p", "b", 20),
            ],
        ),
        fact_web_traffic=(
            "date division_id channel sessions conversions",
            [("2025-11-30", "n", "web", 400, 4), ("2025-12-01", "n", "web", 260, 13)],
        ),
    )
    return lambda measures, by=(), filters=None: adhoc_measure_query(
        spark, source, measures.split(), by, filters
    )


def test_rank_and_share_are_computed_across_divisions_despite_division_filter(ask):
    assert_rows_equal(
        ask("division_revenue_rank revenue_share_pct", filters={DIVISION: "East"}),
        [(3, 20.0)],
    )
    expected_ranks = [("North", 1), ("South", 1), ("East", 3), ("West", 4)]
    assert_rows_equal(ask("division_revenue_rank", [DIVISION]), expected_ranks)
    east_top_filters = {"dim_product.category": "Top", DIVISION: "East"}
    top_tier_df = ask(
        "division_revenue_rank revenue_share_pct", [DIVISION], east_top_filters
    )
    assert_rows_equal(top_tier_df, [("East", 2, 100 / 3)])


def test_rank_respects_filters_on_other_division_attributes(ask):
    ranks_df = ask(
        "division_revenue_rank revenue_share_pct",
        [DIVISION],
        {"dim_division.agri_intensity": "Low"},
    )
    assert_rows_equal(ranks_df, [("East", 1, 20.0), ("West", 2, None)])


def test_resolution_period_measures_override_ticket_date_filter(ask):
    measures = "avg_resolution_hrs resolution_pre_hrs resolution_post_hrs resolution_improvement_pct"
    assert_rows_equal(
        ask(measures, filters={"fact_support_tickets.date": day("2026-02-01")}),
        [(5.0, 8.0, 6.0, 25.0)],
    )
    assert_rows_equal(
        ask(measures, filters={MONTH: "2026-02"}), [(5.0, None, 5.0, None)]
    )


def test_single_measure_query_matches_all_measures_query(spark, rough):
    combined_rows = {
        row[:2]: row for row in adhoc_measure_query(spark, rough).collect()
    }
    assert any(
        row.revenue_per_customer
        for (division, _), row in combined_rows.items()
        if division is None
    )

    def check_measure(name):
        single_values = {
            row[:2]: row[name]
            for row in adhoc_measure_query(spark, rough, [name]).collect()
        }
        assert single_values == pytest.approx(
            {group: combined_rows[group][name] for group in single_values}
        )
        # A repeated measure can only gain groups with a null key, which are introduced by another measure's rows.
        assert all(
            None in group
            for group, row in combined_rows.items()
            if row[name] is not None and group not in single_values
        )

    map_concurrently(spark, check_measure, MEASURES)


def test_measure_repeats_across_high_cardinality_attribute(spark):
    source = make_source_tables(
        spark,
        fact_sales=("total_amount_bdt", [(7,)]),
        fact_iot_readings=("alert_flag", [(True,)]),
    )
    reading_ids = F.explode(F.sequence(F.lit(1), F.lit(150_000)))
    source["fact_iot_readings"] = source["fact_iot_readings"].withColumn(
        "reading_id", reading_ids
    )
    result_df = adhoc_measure_query(
        spark,
        source,
        ["total_revenue", "alert_rate_pct"],
        ["fact_iot_readings.reading_id"],
    )
    assert_rows_equal(
        result_df.groupBy("total_revenue", "alert_rate_pct").count(),
        [(Decimal(7), 100.0, 150_000)],
    )


def test_districts_with_same_name_are_ranked_separately(ask):
    ranks_df = ask(
        "district_revenue_rank",
        ["dim_district.district_id"],
        {"dim_customer.customer_segment": "large"},
    )
    assert_rows_equal(ranks_df, [("1", 2), ("2", 1), (None, 2)])


def test_mom_and_ytd_include_rows_outside_date_filter(ask):
    monthly_df = ask(
        "revenue_mom_pct revenue_ytd",
        [MONTH],
        {MONTH: ["2025-11", "2025-12", "2026-01"]},
    )
    expected = [
        ("2025-11", -100.0, Decimal(40)),
        ("2025-12", None, Decimal(80)),
        ("2026-01", -50.0, Decimal(20)),
    ]
    assert_rows_equal(monthly_df, expected)
    assert_rows_equal(
        ask(
            "revenue_ytd",
            filters={"dim_date.date": lambda date: date <= day("2025-12-09")},
        ),
        [(Decimal(40),)],
    )
    assert_rows_equal(
        ask("revenue_ytd", ["dim_date.year"]),
        [(2025, Decimal(80)), (2026, Decimal(20))],
    )


def test_period_measures_override_period_filter_but_respect_other_date_filters(ask):
    measures = "total_sessions sessions_pre total_traffic_lift_pct conversion_lift_pct"
    assert_rows_equal(
        ask(measures, filters={"dim_date.period_flag": "Post-UX Overhaul"}),
        [(260, 400, -35.0, 400.0)],
    )
    assert_rows_equal(
        ask(measures, filters={MONTH: "2025-11"}), [(400, 400, -100.0, -100.0)]
    )
    expected_by_period = [("Pre-UX Overhaul", 400, 400), ("Post-UX Overhaul", 260, 400)]
    assert_rows_equal(
        ask("total_sessions sessions_pre", ["dim_date.period_flag"]), expected_by_period
    )
    assert_rows_equal(
        ask("sessions_pre", [MONTH, "dim_date.period_flag"]),
        [("2025-11", "Pre-UX Overhaul", 400)],
    )


def test_measure_repeats_across_unrelated_attributes(ask):
    assert_rows_equal(
        ask("total_orders total_sessions", ["dim_product.category"]),
        [("Top", 2, 660), ("Entry", 1, 660)],
    )
    segment_filter = {"dim_customer.customer_segment": "large"}
    by_customer_df = ask(
        "total_sessions", ["dim_customer.customer_id", DIVISION], segment_filter
    )
    assert_rows_equal(by_customer_df, [("b", "North", 660), ("c", "North", 660)])


def test_only_customer_filters_affect_customer_count(ask):
    assert_rows_equal(
        ask("total_customers revenue_per_customer", filters={DIVISION: "South"}),
        [(3, 40 / 3)],
    )
    by_segment_df = ask(
        "revenue_per_customer", ["dim_customer.customer_segment", DIVISION]
    )
    assert_rows_equal(
        by_segment_df,
        [("small", "North", 40.0), ("large", "South", 20.0), ("large", "East", 10.0)],
    )


def test_fact_filters_apply_only_to_their_table_and_can_match_null(ask):
    assert_rows_equal(
        ask("total_orders total_sessions", filters={"fact_sales.district_name": None}),
        [(1, 660)],
    )
    assert_rows_equal(
        ask(
            "total_orders total_sessions", filters={"fact_web_traffic.channel": "post"}
        ),
        [(3, None)],
    )


def test_grouping_columns_are_qualified_only_on_name_collision(ask):
    result_df = ask("total_orders", [DIVISION, "fact_sales.division_name", MONTH])
    assert result_df.columns == [
        "dim_division_division_name",
        "fact_sales_division_name",
        "year_month",
        "total_orders",
    ]


def test_unknown_or_unsupported_names_raise_value_error(spark, ask):
    with pytest.raises(ValueError, match="profit, dim_date.moon"):
        ask("profit", ["dim_date.moon"])
    with pytest.raises(ValueError, match="adhoc_measure_query"):
        compare_slices(spark, make_source_tables(spark), ["revenue_ytd"], {"none": {}})


@pytest.mark.parametrize("dataset", ["small", "rough"])
def test_all_measures_by_division_and_month_match_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    actual = [
        row
        for row in adhoc_measure_query(spark, data_dir).collect()
        if row.division_name and row.year_month
    ]
    assert len(MEASURES) == 33 == len(actual[0]) - 2

    names = [
        *reports.CORE_MEASURES,
        "revenue_mom_pct",
        "revenue_ytd",
        "sessions_mom_pct",
    ]
    _, expected = run_sql(
        data_dir,
        f"""SELECT selection, year_month, {", ".join(names)},
                   rank() OVER (PARTITION BY year_month ORDER BY coalesce(revenue, 0) DESC)
            FROM ({sql.MEASURE_CUBE_SQL}) JOIN ({sql.TIME_INTELLIGENCE_SQL}) USING (selection, year_month)
            WHERE selection <> 'All'""",
    )
    assert_rows_equal(
        [
            (*row[:2], *[row[name] for name in names], row.division_revenue_rank)
            for row in actual
        ],
        expected,
    )


def test_adhoc_queries_match_report_tables(spark, rough):
    def query_measures(measures, *by, filters=None):
        return adhoc_measure_query(spark, rough, measures, by, filters)

    def get_expected_rows(statement, condition):
        return run_sql(rough, f"SELECT * FROM ({statement}) WHERE {condition}")[1]

    expected_overall = get_expected_rows(sql.LAUNCH_MEASURES_SQL, "selection = 'All'")
    assert_rows_equal(
        query_measures(reports.LAUNCH_MEASURES), [row[1:] for row in expected_overall]
    )
    categories_df = query_measures(
        reports.SUPPORT_MEASURES, "fact_support_tickets.category"
    )
    assert_rows_equal(
        categories_df,
        [
            row[1:]
            for row in get_expected_rows(sql.SUPPORT_OVERVIEW_SQL, "NOT is_total")
        ],
    )

    combined_filters = {
        attribute: value
        for filters in reports.FOCUS_FILTERS.values()
        for attribute, value in filters.items()
    }
    expected_combined = get_expected_rows(
        sql.SLICED_MEASURES_SQL, "slice_name = 'combined'"
    )
    assert_rows_equal(
        query_measures(reports.SLICE_MEASURES, filters=combined_filters),
        [row[1:] for row in expected_combined],
    )

    divisions_df = query_measures(
        ["division_revenue_rank", "revenue_share_pct"], DIVISION
    ).dropna(subset="division_name")
    assert_rows_equal(
        divisions_df,
        [
            (row[0], *row[4:6])
            for row in get_expected_rows(sql.DIVISION_REVENUE_MAP_SQL, "true")
        ],
    )
    districts_df = query_measures(
        ["district_revenue_rank"], "dim_district.district_id"
    ).dropna(subset="district_id")
    assert_rows_equal(
        districts_df,
        [
            (row[0], row[5])
            for row in get_expected_rows(
                sql.DISTRICT_REVENUE_RANK_SQL, "year_month = 'All'"
            )
        ],
    )


def test_all_measures_handle_empty_fact_tables(spark, empty):
    [row] = adhoc_measure_query(spark, empty, by=()).collect()
    assert {name for name, value in row.asDict().items() if value} == {
        "division_revenue_rank",
        "district_revenue_rank",
    }
