"""Publish the star schema, cleaned exports, headline KPIs, dashboard and report pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tilth.cleaning.exports import (
    MEDIAN_IMPUTED_COLUMNS,
    repair_customers,
    repair_sales,
    repair_traffic,
)
from tilth.cleaning.profiling import build_table_inventory
from tilth.functions.dates import month_label, month_start
from tilth.functions.numeric import zero_if_null, rounded_percent, rounded_ratio
from tilth.measures import reports
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.schemas import EXPORT_SCHEMAS, GAP_LOG, SCHEMAS, STAR_SCHEMAS
from tilth.operators.joins import merge_aggregates
from tilth.operators.rows import union_with_labels
from tilth.plans import dashboard
from tilth.plans.launch import daily_traffic, launch_headline
from tilth.plans.sales import (
    device_unit_mix,
    order_count,
    revenue_by_division,
    revenue_sum,
    sales_totals,
    top_districts,
)
from tilth.plans.support import resolution_by_category
from tilth.plans.telemetry import alert_shares, device_alert_counts, telemetry_monthly
from tilth.plans.traffic import monthly_traffic, traffic_totals
from tilth.session import map_concurrently
from tilth.sources.csv import read_csv, write_csv
from tilth.sources.scratch import materialize, new_scratch_path
from tilth.sources.tables import (
    Source,
    list_available_tables,
    validate_schemas,
    read_star_tables,
    read_table,
    write_datasets,
    write_json,
    write_parquet,
)

# The columns of each export in which cleaning tries to leave no nulls.
REPAIRED_COLUMNS = {
    "web_traffic_export": ("conversions", *MEDIAN_IMPUTED_COLUMNS),
    "sales_export": ("date", "quantity"),
    "customers_export": ("division_name",),
}

# Dashboard marts that are copies of a fact table.
FACT_MARTS = {
    "data_sales": "fact_sales",
    "data_traffic": "fact_web_traffic",
    "data_tickets": "fact_support_tickets",
}


def star_csv_publish(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write the calendar and star schema tables as CSV to ``out/TABLE``, and return an inventory of the output."""
    out = out or new_scratch_path(spark, "star")
    tables = read_star_tables(
        spark,
        source,
        [*STAR_SCHEMAS, *list_available_tables(spark, source, [GAP_LOG])],
        calendar,
    )
    map_concurrently(
        spark, lambda name: write_csv(tables[name], f"{out}/{name}"), tables
    )
    return build_table_inventory(
        {name: read_csv(spark, f"{out}/{name}", SCHEMAS[name]) for name in tables}
    )


def _build_quality_metrics(
    repaired_df: DataFrame, repaired_columns: tuple[str, ...]
) -> list[Column]:
    defect_names = repaired_df.schema["defects"].dataType.names
    defect_counts = {
        name: zero_if_null(F.sum(F.col("defects")[name].cast("long")))
        for name in defect_names
    }
    metrics = {
        "rows_before": F.count("*") + defect_counts.get("duplicate_rows_removed", 0),
        **defect_counts,
        "rows_after": F.count("*"),
        "values_still_missing": sum(
            F.count("*") - F.count(name) for name in repaired_columns
        ),
    }
    return [metric.alias(name) for name, metric in metrics.items()]


def export_cleaning_run(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    aliases: Mapping[str, str] | None = None,
    further_counts: Mapping[str, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Clean the three exports into CSV at ``out/EXPORT``, and report their defects in ``out/quality_report``.

    Defects are counted as found, whether or not the repair worked; ``values_still_missing`` says what is left. The
    counting rides along with the write, so it needs no pass of its own. ``aliases`` renames traffic channels, and
    ``further_counts`` adds a caller's own figures to an export's part of the report.
    """
    out = out or new_scratch_path(spark, "cleaned")
    validate_schemas(spark, source, [*EXPORT_SCHEMAS, "dim_district"])
    raw_exports = {name: read_table(spark, source, name) for name in EXPORT_SCHEMAS}
    repaired_exports = {
        "web_traffic_export": repair_traffic(
            raw_exports["web_traffic_export"], aliases=aliases
        ),
        "sales_export": repair_sales(raw_exports["sales_export"]),
        "customers_export": repair_customers(
            raw_exports["customers_export"], read_table(spark, source, "dim_district")
        ),
    }

    def write_and_collect_metrics(name: str) -> Column:
        observation = Observation()
        observed_df = repaired_exports[name].observe(
            observation,
            *_build_quality_metrics(repaired_exports[name], REPAIRED_COLUMNS[name]),
        )
        write_csv(observed_df.drop("defects"), f"{out}/{name}")
        metrics = {**observation.get, **(further_counts or {}).get(name, {})}
        metrics_map = F.create_map(
            *[F.lit(part) for entry in metrics.items() for part in entry]
        )
        return metrics_map.cast("map<string,bigint>").alias(name)

    report_df = spark.range(1, numPartitions=1).select(
        map_concurrently(spark, write_and_collect_metrics, repaired_exports)
    )
    unpivoted_df = write_json(report_df, f"{out}/quality_report").unpivot(
        [], list(repaired_exports), "dataset", "counters"
    )
    return unpivoted_df.select(
        "dataset", F.explode("counters").alias("metric", "metric_value")
    )


def headline_record(
    spark: SparkSession,
    source: Source,
    calendar: Calendar = CALENDAR,
    fleet: DataFrame | None = None,
    sales: DataFrame | None = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Return one row of headline KPIs: post-launch lift and its significance, revenue, fleet size, alert rate and CSAT.

    To avoid rescanning the readings, orders and traffic, pass precomputed ``device_alert_counts`` as ``fleet``,
    ``sales_totals`` as ``sales`` and ``daily_traffic`` as ``days``, respectively.
    """
    sales = read_table(spark, source, "fact_sales") if sales is None else sales
    fleet = device_alert_counts(spark, source) if fleet is None else fleet
    alert_flag = F.col("alert_flag")
    alert_count, non_null_flag_count = (
        zero_if_null(F.sum(F.when(condition, F.col("readings"))))
        for condition in (alert_flag, alert_flag.isNotNull())
    )
    alert_rate = rounded_percent(alert_count, non_null_flag_count, 2, half_even=True)
    avg_csat = rounded_ratio(
        F.sum("csat_score"), F.count("csat_score"), 2, half_even=True
    ).cast("double")
    return merge_aggregates(
        [
            launch_headline(spark, source, calendar, days),
            sales.agg(
                revenue_sum(sales).alias("total_revenue_bdt"),
                order_count(sales).alias("total_orders"),
            ),
            fleet.agg(
                F.count_distinct("device_id").alias("total_devices_deployed"),
                alert_rate.alias("pct_iot_readings_with_alert"),
            ),
            read_table(spark, source, "fact_support_tickets").agg(
                avg_csat.alias("avg_csat_score")
            ),
        ]
    )


def eda_kpi_summary(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Save the headline record as JSON in ``out/kpi_summary``, and the data of its five charts in ``out/charts``."""
    out = out or new_scratch_path(spark, "headline")
    # The fact tables may be CSV, so scan each large one once and share its aggregate between the KPIs and the charts.
    aggregates = [
        device_alert_counts(spark, source),
        sales_totals(spark, source, "division_name", "device_model"),
        daily_traffic(spark, source, calendar),
    ]
    fleet_df, sales_df, daily_traffic_df = map_concurrently(
        spark, materialize, aggregates
    )
    charts = {
        "monthly_traffic": monthly_traffic(spark, source, calendar, daily_traffic_df),
        "revenue_by_division": revenue_by_division(spark, source, sales_df),
        "device_unit_mix": device_unit_mix(spark, source, sales_df),
        "alert_type_mix": alert_shares(fleet_df),
        "resolution_by_category": resolution_by_category(spark, source),
    }
    write_datasets(spark, charts, f"{out}/charts")
    return write_json(
        headline_record(spark, source, calendar, fleet_df, sales_df, daily_traffic_df),
        f"{out}/kpi_summary",
    )


def dashboard_publish(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write the dashboard's marts to ``out/marts`` and its summary tables and KPI cards to ``out/summaries``.

    The summaries are computed from the newly written marts, so the two are always consistent. Returns the row count
    per mart and month.
    """
    out = out or new_scratch_path(spark, "dashboard")
    facts = read_star_tables(spark, source, FACT_MARTS.values())
    partitioned_marts = {
        mart: facts[fact].withColumn("year_month", month_label())
        for mart, fact in FACT_MARTS.items()
    }
    partitioned_marts["data_iot_monthly"] = telemetry_monthly(spark, source)
    mart_inputs = {
        **partitioned_marts,
        "data_customers": read_table(spark, source, "dim_customer"),
    }

    def write_mart(mart: str) -> DataFrame:
        if mart not in partitioned_marts:
            return write_parquet(mart_inputs[mart], f"{out}/marts/{mart}")
        # Rebalance by month, or late-arriving rows would make every task write small files to many partitions.
        return write_parquet(
            mart_inputs[mart].hint("rebalance", "year_month"),
            f"{out}/marts/{mart}",
            "year_month",
        )

    marts = dict(zip(mart_inputs, map_concurrently(spark, write_mart, mart_inputs)))
    fleet_df = marts["data_iot_monthly"]
    published_tables = read_star_tables(spark, source, ["dim_division", "dim_product"])
    published_tables.update({fact: marts[mart] for mart, fact in FACT_MARTS.items()})
    # All sales and traffic metrics are additive, so pre-aggregate each mart once and reuse it for every summary.
    group_keys = [month_start().alias("date"), "division_name"]
    aggregates = [
        sales_totals(
            spark, published_tables, *group_keys, "district_name", "device_model"
        ),
        traffic_totals(spark, published_tables, *group_keys, "channel"),
    ]
    sales_df, traffic_df = map_concurrently(spark, materialize, aggregates)
    summaries = {
        "monthly_trend": dashboard.monthly_trend(
            spark, published_tables, fleet_df, sales_df, traffic_df
        ),
        "division_summary": dashboard.division_summary(
            spark, published_tables, fleet_df, sales_df, traffic_df
        ),
        "product_summary": dashboard.product_summary(spark, published_tables, sales_df),
        "ticket_summary": dashboard.ticket_summary(spark, published_tables),
        "top_districts": top_districts(spark, published_tables, sales=sales_df).drop(
            "total_orders"
        ),
        "channel_summary": dashboard.channel_summary(
            spark, published_tables, traffic_df
        ),
        "kpi_cards": dashboard.kpi_cards(
            spark, published_tables, fleet_df, sales_df, traffic_df
        ),
    }
    write_datasets(spark, summaries, f"{out}/summaries")

    month_dfs = {
        mart: df.select(["year_month"] if mart in partitioned_marts else [])
        for mart, df in marts.items()
    }
    return (
        union_with_labels(month_dfs, "mart")
        .groupBy("mart", "year_month")
        .agg(F.count("*").alias("row_count"))
    )


def report_pages_refresh(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write one dataset per BI report chart and table to ``out/NAME``, and return the charts' data points."""
    charts = reports.report_visuals(spark, source, calendar)
    tables = {
        "executive_cards": reports.executive_cards(spark, source),
        "division_revenue_map": reports.division_revenue_map(spark, source),
        "customer_value_slices": reports.customer_value_slices(spark, source),
        "soil_trend": reports.soil_trend(spark, source, calendar),
        "support_overview": reports.support_overview(spark, source, calendar),
        "support_page": reports.support_page(spark, source, calendar),
        **read_star_tables(
            spark, source, list_available_tables(spark, source, [GAP_LOG])
        ),
    }
    written_datasets = write_datasets(
        spark, {**tables, **charts}, out or new_scratch_path(spark, "report")
    )
    points_df = union_with_labels(
        {name: written_datasets[name] for name in charts}, "visual"
    )
    return points_df.select("selection", "visual", "member", "measure_value")


def support_page_refresh(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write the report's support chart and improvement card, for every filter selection, to ``out/support_page``."""
    page_df = reports.support_page(spark, source, calendar)
    return write_parquet(
        page_df, f"{out or new_scratch_path(spark, 'report')}/support_page"
    )
