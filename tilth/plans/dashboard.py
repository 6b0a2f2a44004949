"""Summary tables and KPI cards for the management dashboard.

The dashboard joins facts to divisions by name, fills missing metrics with zero, and takes device metrics from the
monthly telemetry rollup. Pass a materialized rollup as ``fleet`` to avoid scanning the readings. Likewise, pass
materialized ``sales_totals`` and ``traffic_totals`` as ``sales`` and ``traffic`` to avoid scanning those fact tables.
Their dates may be truncated to the first of the month.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.dates import month_label, month_start
from tilth.functions.numeric import zero_if_null, percent, null_if_nan, safe_divide
from tilth.measures.slicer import slicer_choices
from tilth.model.rules import ALL
from tilth.model.schemas import MONEY_TOTAL
from tilth.operators.joins import drill_across
from tilth.operators.rows import aggregate_by_month, union_by_name
from tilth.plans.sales import order_count, revenue_sum
from tilth.plans.telemetry import monthly_conditions, monthly_devices
from tilth.plans.traffic import traffic_sums
from tilth.sources.tables import Source, read_table


def _revenue(sales: DataFrame) -> Column:
    return revenue_sum(sales).alias("revenue_bdt")


def _orders(sales: DataFrame) -> Column:
    return order_count(sales).alias("orders")


def _fill_nulls_with_zero(summary: DataFrame, key: str, *metric_cols: str) -> DataFrame:
    return summary.select(
        key, *[zero_if_null(name).alias(name) for name in metric_cols]
    )


def _sales_and_traffic_summary(
    summary: DataFrame, key: str, *extra_metric_cols: str
) -> DataFrame:
    with_rate = summary.withColumn(
        "conversion_rate_pct", percent("conversions", "sessions")
    )
    metric_cols = (
        "revenue_bdt",
        "orders",
        "sessions",
        "conversions",
        "conversion_rate_pct",
        *extra_metric_cols,
    )
    return _fill_nulls_with_zero(with_rate, key, *metric_cols).orderBy(key)


def _latest_active_devices(
    spark: SparkSession, source: Source, fleet: DataFrame | None, sales: DataFrame
) -> DataFrame:
    """Return ``active_devices`` per division for the latest sales month. Earlier readings are pruned at the scan."""
    latest_month = sales.agg(month_start(F.max("date"))).scalar()
    if fleet is None:
        fleet = monthly_devices(
            read_table(spark, source, "fact_iot_readings").filter(
                F.col("date") >= latest_month
            )
        )
    return fleet.filter(F.col("year_month") == month_label(latest_month)).select(
        "division_name", "active_devices"
    )


def monthly_trend(
    spark: SparkSession,
    source: Source,
    fleet: DataFrame | None = None,
    sales: DataFrame | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Return sales, traffic, fleet size and CSAT for each month that has orders."""
    fleet = (
        monthly_devices(read_table(spark, source, "fact_iot_readings"))
        if fleet is None
        else fleet
    )
    sales = read_table(spark, source, "fact_sales") if sales is None else sales
    traffic = (
        read_table(spark, source, "fact_web_traffic") if traffic is None else traffic
    )
    dated_sales = sales.filter(F.col("date").isNotNull())
    aggregates = [
        aggregate_by_month(traffic, *traffic_sums()),
        fleet.groupBy("year_month").agg(
            F.sum("active_devices").alias("active_devices")
        ),
        aggregate_by_month(
            read_table(spark, source, "fact_support_tickets"),
            F.avg("csat_score").alias("avg_csat"),
        ),
    ]
    summary = drill_across(
        aggregate_by_month(dated_sales, _revenue(sales), _orders(sales)),
        aggregates,
        ["year_month"],
    )
    return _sales_and_traffic_summary(
        summary, "year_month", "active_devices", "avg_csat"
    )


def division_summary(
    spark: SparkSession,
    source: Source,
    fleet: DataFrame | None = None,
    sales: DataFrame | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Return each division's sales, traffic, active devices in the latest sales month and mean monthly alert rate.

    The alert rate is the unweighted mean of the rounded monthly rates.
    """
    monthly_telemetry = (
        monthly_conditions(read_table(spark, source, "fact_iot_readings"))
        if fleet is None
        else fleet
    )
    sales = read_table(spark, source, "fact_sales") if sales is None else sales
    traffic = (
        read_table(spark, source, "fact_web_traffic") if traffic is None else traffic
    )
    aggregates = [
        sales.groupBy("division_name").agg(_revenue(sales), _orders(sales)),
        traffic.groupBy("division_name").agg(*traffic_sums()),
        _latest_active_devices(spark, source, fleet, sales).withColumnRenamed(
            "active_devices", "devices_deployed"
        ),
        monthly_telemetry.groupBy("division_name").agg(
            F.avg("alert_rate_pct").alias("alert_rate_pct")
        ),
    ]
    divisions = read_table(spark, source, "dim_division").select("division_name")
    summary = drill_across(divisions, aggregates, ["division_name"])
    return _sales_and_traffic_summary(
        summary, "division_name", "devices_deployed", "alert_rate_pct"
    )


def product_summary(
    spark: SparkSession, source: Source, sales: DataFrame | None = None
) -> DataFrame:
    """Return units sold and revenue for every model in ``dim_product``, including models with no sales."""
    sales = read_table(spark, source, "fact_sales") if sales is None else sales
    sales_by_model = sales.groupBy("device_model").agg(
        F.sum("quantity").alias("units_sold"), _revenue(sales)
    )
    summary = read_table(spark, source, "dim_product").join(
        sales_by_model, "device_model", "left"
    )
    return _fill_nulls_with_zero(summary, "device_model", "units_sold", "revenue_bdt")


def ticket_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return ticket count, mean resolution time and mean CSAT for each non-null category."""
    return (
        read_table(spark, source, "fact_support_tickets")
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("tickets"),
            zero_if_null(F.avg(null_if_nan("resolution_time_hrs"))).alias(
                "avg_resolution_hrs"
            ),
            zero_if_null(F.avg("csat_score")).alias("avg_csat"),
        )
        .orderBy("category")
    )


def channel_summary(
    spark: SparkSession, source: Source, traffic: DataFrame | None = None
) -> DataFrame:
    """Return sessions, conversions and the pooled conversion rate for each non-null traffic channel."""
    traffic = (
        read_table(spark, source, "fact_web_traffic") if traffic is None else traffic
    )
    return (
        traffic.filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(*traffic_sums())
        .withColumn(
            "conversion_rate_pct", zero_if_null(percent("conversions", "sessions"))
        )
        .orderBy("channel")
    )


def kpi_cards(
    spark: SparkSession,
    source: Source,
    fleet: DataFrame | None = None,
    sales: DataFrame | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Return the six KPIs for each division filter selection. Active devices are counted in the latest sales month."""
    sales = read_table(spark, source, "fact_sales") if sales is None else sales
    traffic = (
        read_table(spark, source, "fact_web_traffic") if traffic is None else traffic
    )
    tickets = read_table(spark, source, "fact_support_tickets")
    aggregates = union_by_name(
        [
            sales.groupBy("division_name").agg(
                _revenue(sales), F.sum("quantity").alias("units_sold")
            ),
            traffic.groupBy("division_name").agg(*traffic_sums()),
            _latest_active_devices(spark, source, fleet, sales),
            tickets.groupBy("division_name").agg(
                F.sum("csat_score").alias("csat_points"),
                F.count("csat_score").alias("rated_tickets"),
            ),
        ]
    )
    metric_cols = aggregates.drop("division_name").columns
    # All metrics are additive, so each row contributes once to its own division and once to the ALL selection.
    exploded = aggregates.withColumn(
        "selection", F.explode(F.array_distinct(F.array("division_name", F.lit(ALL))))
    )
    totals = exploded.groupBy("selection").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )
    cards = drill_across(slicer_choices(spark, source), [totals], ["selection"])
    return _fill_nulls_with_zero(cards, "selection", *metric_cols).select(
        "selection",
        F.col("revenue_bdt").cast(MONEY_TOTAL),
        "units_sold",
        percent("conversions", "sessions").alias("conversion_rate_pct"),
        F.col("sessions").alias("total_sessions"),
        "active_devices",
        safe_divide("csat_points", "rated_tickets").alias("avg_csat"),
    )
