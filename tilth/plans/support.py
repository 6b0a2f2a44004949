"""Support ticket analyses: service levels, recurring issues, onboarding, and the latest reading for each ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.numeric import (
    zero_if_null,
    percent,
    null_if_nan,
    safe_divide,
    rounded_mean,
    rounded_ratio,
)
from tilth.model.calendar import CALENDAR, SUPPORT_PERIODS, Calendar
from tilth.operators.joins import as_of_join
from tilth.operators.rows import first_per_key
from tilth.operators.windows import assign_run_numbers
from tilth.sources.tables import Source, read_table

SETUP_CATEGORY = "Installation"


def support_sla(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return mean resolution time and CSAT per category, before and after the process fix, across all statuses."""
    return (
        read_table(spark, source, "fact_support_tickets")
        .groupBy("category", calendar.period(SUPPORT_PERIODS).alias("period"))
        .agg(
            F.count("*").alias("tickets"),
            rounded_mean("resolution_time_hrs", 1).alias("avg_resolution_hrs"),
            rounded_ratio(F.sum("csat_score"), F.count("csat_score"), 2)
            .cast("double")
            .alias("avg_csat"),
        )
        .orderBy("category", "period")
    )


def resolution_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the resolution chart data: mean resolution hours per non-null ticket category, fastest first."""
    return (
        read_table(spark, source, "fact_support_tickets")
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.avg(null_if_nan("resolution_time_hrs")).alias("avg_resolution_hrs"))
        .orderBy(F.asc_nulls_last("avg_resolution_hrs"), "category")
    )


def ticket_latest_reading(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Join each ticket to the latest reading from any of the customer's devices as of the ticket date, for diagnosis.

    Readings dated before the calendar start are caused by device clock resets and are ignored.
    """
    tickets = read_table(spark, source, "fact_support_tickets").select(
        "ticket_id", "customer_id", "date"
    )
    readings = read_table(spark, source, "fact_iot_readings").filter(
        F.col("date") >= calendar.start
    )
    history = readings.select(
        "customer_id", "date", "reading_id", "device_id", "battery_pct", "alert_type"
    )
    return as_of_join(
        tickets,
        history,
        "customer_id",
        "date",
        tie_break="reading_id",
        row_id="ticket_id",
    ).select(
        "ticket_id",
        "latest.reading_id",
        "latest.device_id",
        F.col("latest.date").alias("reading_date"),
        F.datediff("date", "latest.date").alias("age_days"),
        null_if_nan("latest.battery_pct").alias("battery_pct"),
        "latest.alert_type",
    )


def recurring_tickets(
    spark: SparkSession, source: Source, max_gap_days: int = 30
) -> DataFrame:
    """Find runs of two or more tickets per customer and category, each within ``max_gap_days`` of the previous one."""
    issue_keys = ["customer_id", "category"]
    daily_tickets = (
        read_table(spark, source, "fact_support_tickets")
        .dropna(subset=issue_keys)
        .groupBy(*issue_keys, "date")
        .agg(
            F.min("ticket_id").alias("first_ticket_id"),
            F.count("*").alias("tickets"),
            F.sum(null_if_nan("resolution_time_hrs")).alias("hours"),
            F.max_by("status", "ticket_id").alias("status"),
        )
    )
    runs = (
        assign_run_numbers(daily_tickets, issue_keys, "date", "date", max_gap_days)
        .groupBy(*issue_keys, "run_no")
        .agg(
            F.min_by("first_ticket_id", "date").alias("first_ticket_id"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("tickets").alias("tickets"),
            F.sum("hours").alias("total_resolution_hrs"),
            F.max_by("status", "date").alias("last_status"),
        )
        .filter(F.col("tickets") > 1)
    )
    return runs.select(
        "first_ticket_id", *runs.drop("first_ticket_id", "run_no").columns
    )


def onboarding_impact(
    spark: SparkSession,
    source: Source,
    follow_up_days: int = 30,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Count first-time buyers who opened an installation ticket, per product tier, before and after the process fix.

    Only buyers whose entire follow-up period falls within the calendar are included, because an incomplete follow-up
    would understate the ticket rate of recent buyers.
    """
    orders = read_table(spark, source, "fact_sales").dropna(
        subset=["customer_id", "date"]
    )
    orders = orders.select(
        "customer_id", F.col("date").alias("bought"), "order_id", "product_id"
    )
    follow_up_end = F.date_add("bought", follow_up_days)
    buyers = first_per_key(orders, "customer_id", ["bought", "order_id"])
    buyers = buyers.filter(calendar.covers("bought") & calendar.covers(follow_up_end))

    hours = null_if_nan("resolution_time_hrs")
    daily_tickets = (
        read_table(spark, source, "fact_support_tickets")
        .filter((F.col("category") == SETUP_CATEGORY) & calendar.covers())
        .groupBy(F.col("customer_id").alias("caller_id"), "date")
        .agg(
            F.count("*").alias("tickets"),
            F.sum(hours).alias("hours"),
            F.count(hours).alias("timed"),
        )
    )
    in_follow_up = (F.col("customer_id") == F.col("caller_id")) & F.col("date").between(
        F.col("bought"), follow_up_end
    )
    buyer_totals = (
        buyers.join(daily_tickets, in_follow_up, "left")
        .groupBy("customer_id", "bought", "product_id")
        .agg(*[F.sum(name).alias(name) for name in ("tickets", "hours", "timed")])
    )

    tiers = read_table(spark, source, "dim_product").select(
        "product_id", F.col("category").alias("tier")
    )
    return (
        buyer_totals.join(tiers, "product_id", "left")
        .groupBy(calendar.period(SUPPORT_PERIODS, "bought").alias("period"), "tier")
        .agg(
            F.count("*").alias("new_buyers"),
            zero_if_null(F.sum("tickets")).alias("setup_tickets"),
            F.count("tickets").alias("buyers_with_ticket"),
            percent(F.count("tickets"), F.count("*")).alias("ticket_rate_pct"),
            safe_divide(F.sum("hours"), F.sum("timed")).alias("avg_resolution_hrs"),
        )
    )
