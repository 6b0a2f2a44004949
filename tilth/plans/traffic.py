"""Web traffic analyses over the reporting calendar."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName
from tilth.functions.numeric import zero_if_null, rounded_percent
from tilth.model.calendar import CALENDAR, Calendar
from tilth.operators.joins import drill_across, cross_join_members
from tilth.operators.rows import aggregate_by_month
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import Source, read_table, write_parquet


def read_calendar_traffic(
    spark: SparkSession, source: Source, calendar: Calendar
) -> DataFrame:
    """Read the traffic rows dated within the calendar."""
    return read_table(spark, source, "fact_web_traffic").filter(calendar.covers())


def traffic_sums() -> list[Column]:
    """Return aggregate expressions that sum ``sessions`` and ``conversions``, with null sums replaced by zero."""
    return [
        zero_if_null(F.sum(name)).alias(name) for name in ("sessions", "conversions")
    ]


def traffic_totals(spark: SparkSession, source: Source, *by: ColumnOrName) -> DataFrame:
    """Aggregate ``sessions`` and ``conversions`` per group, including dates outside the calendar.

    The result can be passed as ``traffic`` in place of the fact table, if it is grouped by all the analysis's keys.
    """
    return (
        read_table(spark, source, "fact_web_traffic").groupBy(*by).agg(*traffic_sums())
    )


def monthly_traffic(
    spark: SparkSession,
    source: Source,
    calendar: Calendar = CALENDAR,
    days: DataFrame | None = None,
) -> DataFrame:
    """Return sessions, conversions and the pooled conversion rate for each calendar month with traffic.

    Pass the calendar's precomputed ``daily_traffic`` as ``days`` to avoid scanning the fact table.
    """
    days = read_calendar_traffic(spark, source, calendar) if days is None else days
    monthly = aggregate_by_month(days, *traffic_sums())
    conversion_rate = rounded_percent("conversions", "sessions", 2, half_even=True)
    return monthly.withColumn("conversion_rate_pct", conversion_rate).orderBy(
        "year_month"
    )


def calendar_dimension(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write the date dimension to ``out/dim_date`` and return it with daily traffic row counts to reveal data gaps."""
    dim_date = write_parquet(
        calendar.dimension(spark),
        f"{out or new_scratch_path(spark, 'calendar')}/dim_date",
    )
    row_counts = (
        read_calendar_traffic(spark, source, calendar)
        .groupBy("date")
        .agg(F.count("*").alias("traffic_rows"))
    )
    return dim_date.join(row_counts, "date", "left").withColumn(
        "traffic_rows", zero_if_null("traffic_rows")
    )


def traffic_dense_grid(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return traffic for every calendar day, ``dim_division`` entry and observed channel, zero-filling outages."""
    keys = ["date", "division_id", "channel"]
    traffic = read_table(spark, source, "fact_web_traffic").filter(
        F.col("channel").isNotNull()
    )
    divisions = read_table(spark, source, "dim_division").select("division_id")
    grid = cross_join_members(traffic.select("channel").distinct(), divisions)
    totals = (
        traffic.filter(calendar.covers())
        .groupBy(keys)
        .agg(F.count("*").alias("source_rows"), *traffic_sums())
    )
    return drill_across(
        grid.withColumn("date", F.explode(calendar.days())), [totals], keys
    ).fillna(0)
