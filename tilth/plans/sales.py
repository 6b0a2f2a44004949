"""Revenue analyses by month, division, district and device model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName
from tilth.functions.numeric import zero_if_null, rounded_percent, rounded_ratio
from tilth.functions.text import format_amount, format_id, split_list
from tilth.operators.numbering import add_row_numbers
from tilth.operators.rows import aggregate_by_month
from tilth.operators.sampling import sample_rows
from tilth.operators.windows import group_total, previous_value
from tilth.sources.tables import Source, read_table


def _revenue(alias: str) -> Column:
    return F.sum("total_amount_bdt").alias(alias)


def sales_totals(spark: SparkSession, source: Source, *by: ColumnOrName) -> DataFrame:
    """Aggregate ``orders``, ``quantity`` and ``total_amount_bdt`` per group.

    The result can be passed as ``sales`` in place of the raw orders, provided it is grouped by all the analysis's keys.
    """
    aggregates = [
        F.count("*").alias("orders"),
        F.sum("quantity").alias("quantity"),
        _revenue("total_amount_bdt"),
    ]
    return read_table(spark, source, "fact_sales").groupBy(*by).agg(*aggregates)


def order_count(sales: DataFrame) -> Column:
    """Return an aggregate expression that counts orders in either raw orders or ``sales_totals`` output."""
    return zero_if_null(F.sum("orders")) if "orders" in sales.columns else F.count("*")


def revenue_sum(sales: DataFrame) -> Column:
    """Return an aggregate expression for revenue, with the same precision for raw orders and ``sales_totals``."""
    revenue = F.sum("total_amount_bdt")
    return (
        revenue.cast(sales.schema["total_amount_bdt"].dataType)
        if "orders" in sales.columns
        else revenue
    )


def monthly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and orders per month, with growth over the most recent earlier month that had orders.

    Orders with a null date are grouped under a null month, which sorts first and is never used as a growth baseline.
    """
    sales = read_table(spark, source, "fact_sales")
    monthly = aggregate_by_month(
        sales, _revenue("revenue_bdt"), F.count("*").alias("orders")
    )
    dated_revenue = F.when(F.col("year_month").isNotNull(), F.col("revenue_bdt"))
    with_previous = monthly.withColumn(
        "previous", previous_value(dated_revenue, "year_month")
    )
    growth = rounded_percent(F.col("revenue_bdt") - F.col("previous"), "previous", 1)
    return with_previous.select(
        *monthly.columns, growth.alias("mom_growth_pct")
    ).orderBy("year_month")


def regional_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Rank divisions by revenue, with orders, units, average billed order value and share of total revenue."""
    divisions = (
        read_table(spark, source, "fact_sales")
        .groupBy("division_name")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("quantity").alias("units_sold"),
            _revenue("total_revenue_bdt"),
            F.count("total_amount_bdt").alias("billed_orders"),
        )
        .withColumn("all_revenue", group_total("total_revenue_bdt"))
    )
    metrics = {
        "avg_order_value_bdt": rounded_ratio("total_revenue_bdt", "billed_orders").cast(
            "long"
        ),
        "pct_of_total_revenue": rounded_percent("total_revenue_bdt", "all_revenue", 1),
    }
    return (
        divisions.withColumns(metrics)
        .drop("billed_orders", "all_revenue")
        .orderBy(F.desc("total_revenue_bdt"))
    )


def revenue_by_division(
    spark: SparkSession, source: Source, sales: DataFrame | None = None
) -> DataFrame:
    """Return the revenue chart data: revenue per non-null division, highest first, with bar and axis labels."""
    sales = read_table(spark, source, "fact_sales") if sales is None else sales
    valid_sales = sales.filter(F.col("division_name").isNotNull())
    divisions = valid_sales.groupBy("division_name").agg(
        zero_if_null(revenue_sum(sales)).alias("revenue_bdt")
    )
    labels = {
        "bar_label": format_amount("revenue_bdt"),
        "axis_label": format_amount("revenue_bdt", in_millions=True),
    }
    return divisions.withColumns(labels).orderBy(F.desc("revenue_bdt"), "division_name")


def product_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return units, revenue and revenue share for each device model with orders, highest revenue first."""
    sales = read_table(spark, source, "fact_sales")
    models = sales.groupBy("device_model").agg(
        F.sum("quantity").alias("units_sold"), _revenue("revenue_bdt")
    )
    return (
        models.withColumn("all_revenue", group_total("revenue_bdt"))
        .select(
            *models.columns,
            rounded_percent("revenue_bdt", "all_revenue", 1).alias("pct_of_revenue")
        )
        .orderBy(F.desc("revenue_bdt"))
    )


def device_unit_mix(
    spark: SparkSession, source: Source, sales: DataFrame | None = None
) -> DataFrame:
    """Return each non-null model's share of units sold. Shares are whole percentages and may not sum to 100."""
    sales = read_table(spark, source, "fact_sales") if sales is None else sales
    valid_sales = sales.filter(F.col("device_model").isNotNull())
    models = valid_sales.groupBy("device_model").agg(
        zero_if_null(F.sum("quantity")).alias("units_sold")
    )
    share = rounded_percent("units_sold", "all_units", 0, half_even=True).cast("long")
    return (
        models.withColumn("all_units", group_total("units_sold"))
        .select(*models.columns, share.alias("unit_share_pct"))
        .orderBy(F.desc("units_sold"))
    )


def top_districts(
    spark: SparkSession, source: Source, count: int = 10, sales: DataFrame | None = None
) -> DataFrame:
    """Return the top districts by revenue, for dealer and stock planning.

    Districts with the same name in different divisions are ranked separately.
    """
    sales = read_table(spark, source, "fact_sales") if sales is None else sales
    return (
        sales.groupBy("district_name", "division_name")
        .agg(
            order_count(sales).alias("total_orders"),
            revenue_sum(sales).alias("total_revenue_bdt"),
        )
        .orderBy(
            F.desc("total_revenue_bdt"),
            F.asc_nulls_last("district_name"),
            F.asc_nulls_last("division_name"),
        )
        .limit(count)
    )


def sensor_units_shipped(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per model and built-in sensor, with units shipped for that model and across all models."""
    units_sold = (
        read_table(spark, source, "fact_sales")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    products = read_table(spark, source, "dim_product").join(
        units_sold, "product_id", "left"
    )
    sensors = products.select(
        "*", F.posexplode(split_list("sensors_included")).alias("position", "sensor")
    )
    return sensors.select(
        "product_id",
        (F.col("position") + 1).alias("sensor_no"),
        "sensor",
        "device_model",
        zero_if_null("units").alias("units_shipped"),
        group_total(zero_if_null("units"), ["sensor"]).alias("sensor_total"),
    )


def order_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign deterministic, gapless order numbers and formatted codes in date order, with null dates last."""
    orders = read_table(spark, source, "fact_sales").select("order_id", "date")
    numbered = add_row_numbers(
        orders, [F.asc_nulls_last("date"), "order_id"], "order_no"
    )
    return numbered.withColumn("order_code", format_id("ORD", "order_no", 5))


def order_sample(
    spark: SparkSession, source: Source, fraction: float = 0.01, seed: int = 2
) -> DataFrame:
    """Return a reproducible random sample of exactly the given fraction of orders, for audits and spot checks."""
    orders = read_table(spark, source, "fact_sales").select(
        "order_id", "date", "division_name", "total_amount_bdt"
    )
    return sample_rows(orders, "order_id", fraction, seed)
