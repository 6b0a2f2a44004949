"""Customer value metrics by segment, acquisition channel, signup cohort and individual customer.

Facts are pre-aggregated per customer before the join to the customer dimension. This avoids join skew from
high-volume customers, such as a cooperative with a third of all orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.dates import month_label, month_start, month_diff
from tilth.functions.numeric import zero_if_null, percent, rounded_ratio
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.schemas import MONEY_TOTAL
from tilth.operators.copies import drop_duplicate_rows
from tilth.operators.joins import drill_across
from tilth.operators.sampling import weighted_assign
from tilth.operators.windows import running_total
from tilth.sources.tables import Source, read_table


def _customer_spend(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy("customer_id", *keys).agg(
        F.count("*").alias("orders"), F.sum("total_amount_bdt").alias("revenue")
    )


def _customer_value_by(
    spark: SparkSession, source: Source, attribute: str
) -> DataFrame:
    customers = read_table(spark, source, "dim_customer")
    revenue = F.sum("revenue").cast(MONEY_TOTAL)
    return (
        customers.join(
            _customer_spend(read_table(spark, source, "fact_sales")),
            "customer_id",
            "left",
        )
        .groupBy(attribute)
        .agg(
            F.count("*").alias("customers"),
            zero_if_null(F.sum("orders")).alias("orders"),
            F.round(revenue).cast("long").alias("total_revenue_bdt"),
            rounded_ratio(revenue, F.count("*"))
            .cast("long")
            .alias("revenue_per_customer_bdt"),
        )
        .orderBy(F.desc("revenue_per_customer_bdt"))
    )


def segment_value(spark: SparkSession, source: Source) -> DataFrame:
    """Rank farm-size segments by revenue per customer, including customers with no orders."""
    return _customer_value_by(spark, source, "customer_segment")


def acquisition_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Rank acquisition channels by revenue per acquired customer, including customers with no orders."""
    return _customer_value_by(spark, source, "acquisition_channel").drop("orders")


def _customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "dim_customer").select(
        "customer_id", month_start("signup_date").alias("cohort")
    )


def signup_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's new customer count and their revenue that month, including orders placed before signup."""
    monthly_spend = _customer_spend(
        read_table(spark, source, "fact_sales").withColumn("cohort", month_start()),
        "cohort",
    )
    return (
        _customer_cohorts(spark, source)
        .join(monthly_spend, ["customer_id", "cohort"], "left")
        .groupBy("cohort")
        .agg(F.count("*").alias("new_customers"), F.sum("revenue").alias("revenue"))
        .select(
            month_label("cohort").alias("signup_month"),
            "new_customers",
            zero_if_null(F.round("revenue").cast("long")).alias(
                "revenue_from_orders_same_month"
            ),
        )
        .orderBy("signup_month")
    )


def cohort_retention(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return monthly retention and cumulative revenue for each signup cohort through the end of the calendar."""
    first_month = calendar.start.replace(day=1)
    customers = _customer_cohorts(spark, source).filter(
        F.col("cohort").between(first_month, calendar.end)
    )
    offsets = F.sequence(F.lit(0), month_diff(F.lit(calendar.end), "cohort"))
    spine = (
        customers.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("offset", F.explode(offsets))
    )

    monthly_spend = _customer_spend(
        read_table(spark, source, "fact_sales").withColumn("month", month_start()),
        "month",
    )
    activity = (
        customers.join(monthly_spend, "customer_id")
        .groupBy("cohort", month_diff("month", "cohort").alias("offset"))
        .agg(
            F.count("*").alias("buyers"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
    )
    return drill_across(spine, [activity], ["cohort", "offset"]).select(
        month_label("cohort").alias("signup_month"),
        F.col("offset").alias("month_offset"),
        "cohort_size",
        zero_if_null("buyers").alias("buyers"),
        percent(zero_if_null("buyers"), "cohort_size").alias("retention_pct"),
        zero_if_null("revenue").alias("revenue_bdt"),
        running_total(zero_if_null("revenue"), "offset", ["cohort"]).alias(
            "cumulative_revenue_bdt"
        ),
    )


def customer_360(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer with order, fleet and support metrics. Redelivered readings are deduplicated."""
    order_stats = (
        read_table(spark, source, "fact_sales")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_amount_bdt").alias("revenue_bdt"),
            F.min("date").alias("first_order_date"),
            F.max("date").alias("last_order_date"),
        )
    )
    readings = read_table(spark, source, "fact_iot_readings")
    fleet_stats = (
        drop_duplicate_rows(
            readings.select("reading_id", "customer_id", "device_id", "alert_flag"),
            "reading_id",
        )
        .groupBy("customer_id")
        .agg(
            F.count_distinct("device_id").alias("devices"),
            F.count("*").alias("readings"),
            F.count_if("alert_flag").alias("alert_readings"),
        )
    )
    support_stats = (
        read_table(spark, source, "fact_support_tickets")
        .groupBy("customer_id")
        .agg(F.count("*").alias("tickets"), F.avg("csat_score").alias("avg_csat"))
    )
    customers = read_table(spark, source, "dim_customer").select(
        "customer_id", "customer_segment"
    )
    for stats in (order_stats, fleet_stats, support_stats):
        customers = customers.join(stats, "customer_id", "left")
    zero_fill_cols = (
        "orders",
        "revenue_bdt",
        "devices",
        "readings",
        "alert_readings",
        "tickets",
    )
    return customers.withColumns({name: zero_if_null(name) for name in zero_fill_cols})


def weighted_division_assignment(
    spark: SparkSession, source: Source, seed: int = 42
) -> DataFrame:
    """Assign each customer an outreach division by seeded random sampling, using the planned market weights."""
    customers = read_table(spark, source, "dim_customer").select("customer_id")
    divisions = read_table(spark, source, "dim_division")
    assigned = weighted_assign(
        customers, "customer_id", divisions, "division_id", "traffic_weight", seed
    )
    return assigned.withColumnRenamed("division_id", "assigned_division_id")
