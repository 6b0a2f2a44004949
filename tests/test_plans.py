"""Test the physical plan properties that queries need in order to scale to large tables."""

import inspect
import re

import pytest

from tests.support import make_source_tables
from tilth.cli import COMMANDS
from tilth.measures import reports, requests
from tilth.measures.requests import adhoc_measure_query
from tilth.plans import attribution, customers, dashboard, fleet, sales, traffic

ANALYSES = [
    command
    for command in COMMANDS
    if "out" not in inspect.signature(command).parameters
]


def walk_plan(node):
    yield node
    children = node.children()
    for index in range(children.size()):
        yield from walk_plan(children.apply(index))


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan()


def find_table_scans(df, table_name):
    scans = (
        node.metadata()
        for node in walk_plan(get_physical_plan(df))
        if node.nodeName().startswith("Scan parquet")
    )
    return [scan for scan in scans if table_name in scan.apply("Location")]


def has_unaggregated_fact_scan(node):
    if "Aggregate" in node.nodeName():
        return False
    if node.nodeName().startswith("Scan parquet"):
        return bool(
            re.search("fact_|_export|dim_customer", node.metadata().apply("Location"))
        )
    children = node.children()
    return any(
        has_unaggregated_fact_scan(children.apply(index))
        for index in range(children.size())
    )


@pytest.fixture(autouse=True)
def whole_paths(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("query", ANALYSES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_python_udf_or_window_over_unaggregated_rows(
    spark, tiny, as_on_a_cluster, query
):
    nodes = list(walk_plan(get_physical_plan(query(spark, tiny))))
    node_names = " ".join(node.nodeName() for node in nodes)
    assert not re.search("CartesianProduct|NestedLoop", node_names)
    assert query is attribution.conversion_lift_interval or not re.search(
        "Python|Pandas|Arrow", node_names
    )
    assert not any(
        has_unaggregated_fact_scan(node)
        for node in nodes
        if node.nodeName() == "Window"
    )


@pytest.mark.parametrize(
    "query",
    [customers.segment_value, customers.cohort_retention, reports.sliced_measures],
)
def test_dimensions_are_broadcast_only_below_auto_broadcast_threshold(
    spark, tiny, as_on_a_cluster, query
):
    broadcast_sides = [
        node.right()
        for node in walk_plan(get_physical_plan(query(spark, tiny)))
        if "Broadcast" in node.nodeName()
    ]
    # Only the hot key list has a broadcast hint, because its size is bounded.
    assert all(
        "_ways" in side.output().toString() and "limit=" in side.toString()
        for side in broadcast_sides
    )
    assert bool(broadcast_sides) == (query is reports.sliced_measures)


def test_all_measures_query_scans_fact_sales_once(spark, tiny, monkeypatch):
    intermediate_dfs = []
    original_materialize = requests.materialize
    monkeypatch.setattr(
        requests,
        "materialize",
        lambda df: intermediate_dfs.append(df) or original_materialize(df),
    )
    result_df = adhoc_measure_query(spark, tiny)
    assert (
        sum(
            len(find_table_scans(df, "fact_sales"))
            for df in [*intermediate_dfs, result_df]
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        sales.regional_sales,
        sales.product_mix,
        reports.measure_cube,
        reports.sliced_measures,
    ],
)
def test_shares_subtotals_and_slices_scan_fact_sales_once(spark, tiny, query):
    assert len(find_table_scans(query(spark, tiny), "fact_sales")) == 1


@pytest.mark.parametrize("query", [traffic.monthly_traffic])
def test_date_filter_and_projection_are_pushed_down(spark, tiny, query):
    [scan] = find_table_scans(query(spark, tiny), "fact_web_traffic")
    assert (
        scan.apply("ReadSchema")
        == "struct<date:date,sessions:bigint,conversions:bigint>"
    )
    assert "GreaterThanOrEqual(date,2025-01-01)" in scan.apply("PushedFilters")


@pytest.mark.parametrize("query", [dashboard.kpi_cards, dashboard.division_summary])
def test_current_device_count_scans_only_latest_telemetry(spark, tiny, query):
    [scan] = [
        scan
        for scan in find_table_scans(query(spark, tiny), "fact_iot")
        if "device_id" in scan.apply("ReadSchema")
    ]
    assert re.search(r"date#\d+ >= scalar-subquery", scan.apply("DataFilters"))


def test_reading_schedule_has_at_most_one_sort_or_aggregate_per_stage(spark):
    readings = [(1, "a", "2026-04-01"), (2, "a", "2026-04-16"), (3, "b", "2026-04-09")]
    schedule_df = fleet.reading_schedule(
        spark,
        make_source_tables(
            spark, fact_iot_readings=("reading_id device_id date", readings)
        ),
    )
    plan = schedule_df._jdf.queryExecution().executedPlan().initialPlan()
    stages = " ".join(node.nodeName() for node in walk_plan(plan)).split("Exchange")
    assert max(len(re.findall("Sort|Aggregate", stage)) for stage in stages) == 1


def test_adhoc_query_filters_are_pushed_down(spark, tiny):
    filters = {"fact_sales.channel": "Web Shop", "dim_customer.crop_type": "Onion"}
    result_df = adhoc_measure_query(spark, tiny, ["total_revenue"], [], filters)
    assert "EqualTo(channel,Web Shop)" in find_table_scans(result_df, "fact_sales")[
        0
    ].apply("PushedFilters")
    assert "EqualTo(crop_type,Onion)" in find_table_scans(result_df, "dim_customer")[
        0
    ].apply("PushedFilters")
