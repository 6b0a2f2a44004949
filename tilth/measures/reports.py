"""Datasets for the pages of the BI report.

The report joins facts to divisions by id and returns null for measures with no data. The ``selection`` column holds the
value selected in the division slicer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.functions.dates import month_label, month_start
from tilth.functions.text import format_amount
from tilth.measures.definitions import (
    TOTALS,
    measure,
    merge_totals,
    partial_totals,
    group_totals_by_pass,
)
from tilth.measures.requests import compare_slices
from tilth.measures.slicer import with_total_member, merge_per_selection, slicer_choices
from tilth.model.calendar import CALENDAR, WINTER, Calendar
from tilth.model.rules import ALL, SMALLHOLDER, TOP_TIER, moisture_target
from tilth.model.schemas import RELATIONSHIPS
from tilth.operators.joins import drill_across, cross_join_members, merge_aggregates
from tilth.operators.rows import union_by_name
from tilth.operators.windows import (
    group_total,
    previous_value,
    rank_members,
    year_to_date,
)
from tilth.sources.tables import Source, read_table

CARD_MEASURES = (
    "total_revenue",
    "units_sold",
    "conversion_rate_pct",
    "total_sessions",
    "active_devices",
    "avg_csat",
)

CORE_MEASURES = (
    *("total_revenue", "total_orders", "units_sold", "avg_order_value"),
    *(
        "total_sessions",
        "total_conversions",
        "conversion_rate_pct",
        "avg_bounce_rate_pct",
    ),
    *("active_devices", "alert_rate_pct", "avg_soil_moisture_pct", "avg_soil_ph"),
    *("total_tickets", "avg_resolution_hrs", "avg_csat"),
)

LAUNCH_MEASURES = (
    *(
        "sessions_pre",
        "sessions_post",
        "conversion_rate_pre_pct",
        "conversion_rate_post_pct",
    ),
    *("conversion_lift_pct", "total_traffic_lift_pct"),
)

SUPPORT_MEASURES = (
    *("total_tickets", "tickets_resolved_pct", "avg_resolution_hrs"),
    *("resolution_pre_hrs", "resolution_post_hrs", "resolution_improvement_pct"),
)

SLICE_MEASURES = (
    *("total_revenue", "total_orders", "total_sessions", "active_devices"),
    *("total_tickets", "total_customers", "revenue_per_customer"),
)

# One filter per dimension, each selecting the business's core market.
FOCUS_FILTERS = {
    "season": {"dim_date.agri_season": WINTER},
    "intensity": {"dim_division.agri_intensity": "High"},
    "tier": {"dim_product.category": TOP_TIER},
    "segment": {"dim_customer.customer_segment": SMALLHOLDER},
}

TOP_DISTRICTS = 10

_DISTRICT_KEYS = list(RELATIONSHIPS["dim_district"].keys)


def _with_month(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add a ``month`` column, which is null for rows outside the calendar range."""
    return df.withColumn("month", F.when(calendar.covers(), month_start()))


def _explode_months_with_total(calendar: Calendar) -> Column:
    return F.explode(
        F.array_append(
            F.transform(calendar.months(), lambda month: month_label(month)), ALL
        )
    )


def _totals_per_selection(
    spark: SparkSession,
    source: Source,
    measures: Sequence[str],
    pre_aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
    by: Sequence[str] = (),
) -> list[DataFrame]:
    """Compute totals per selection. Fact tables are pre-aggregated separately, then all sums are merged together."""
    merge_groups: dict[str, list[tuple[DataFrame, list[str]]]] = {}
    for table, names in group_totals_by_pass(measures):
        partial_df = pre_aggregate(read_table(spark, source, table), names)
        merge_groups.setdefault(
            names[0] if TOTALS[names[0]].distinct else "sums", []
        ).append((partial_df, names))
    batches = (zip(*group) for group in merge_groups.values())
    return [
        merge_per_selection(spark, source, union_by_name(dfs), sum(names, []), by)
        for dfs, names in batches
    ]


def _card_measures(
    spark: SparkSession, source: Source, measures: Sequence[str], calendar: Calendar
) -> DataFrame:
    def pre_aggregate(df: DataFrame, total_names: Sequence[str]) -> DataFrame:
        return partial_totals(df, total_names, ["division_id"], calendar)

    cards_df = drill_across(
        slicer_choices(spark, source),
        _totals_per_selection(spark, source, measures, pre_aggregate),
        ["selection"],
    )
    return cards_df.select("selection", *map(measure, measures))


def _monthly_totals(
    spark: SparkSession, source: Source, measures: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Compute the totals for measures of one fact table, per selection and calendar ``month`` with data."""
    [(table, total_names)] = group_totals_by_pass(measures)
    fact_df = (
        read_table(spark, source, table)
        .filter(calendar.covers())
        .withColumn("month", month_start())
    )
    partial_df = partial_totals(
        fact_df, total_names, ["division_id", "month"], calendar
    )
    return merge_per_selection(spark, source, partial_df, total_names, ["month"])


def executive_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the six executive KPI cards per selection. A device in several divisions counts once in the total."""
    return _card_measures(spark, source, CARD_MEASURES, CALENDAR)


def launch_measures(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return pre- and post-overhaul traffic measures per selection. Traffic lift compares totals, not daily averages."""
    return _card_measures(spark, source, LAUNCH_MEASURES, calendar)


def measure_cube(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the fifteen core measures per selection and month, with subtotals and a grand total."""

    def pre_aggregate(df: DataFrame, total_names: Sequence[str]) -> DataFrame:
        partial_df = partial_totals(
            _with_month(df, calendar), total_names, ["division_id", "month"], calendar
        )
        return with_total_member(partial_df, "year_month", month_label("month"))

    aggregates = _totals_per_selection(
        spark, source, CORE_MEASURES, pre_aggregate, ["year_month"]
    )
    spine_df = slicer_choices(spark, source).withColumn(
        "year_month", _explode_months_with_total(calendar)
    )
    return drill_across(spine_df, aggregates, spine_df.columns).select(
        *spine_df.columns, *map(measure, CORE_MEASURES)
    )


def sliced_measures(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return seven measures unfiltered, per focus filter and with all filters. Filters apply only to related facts."""
    combined = {
        attribute: criterion
        for filters in FOCUS_FILTERS.values()
        for attribute, criterion in filters.items()
    }
    return compare_slices(
        spark,
        source,
        SLICE_MEASURES,
        {"none": {}, **FOCUS_FILTERS, "combined": combined},
        calendar,
    )


def time_intelligence(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return month-over-month growth and year-to-date revenue per selection and month."""
    spine_df = slicer_choices(spark, source).withColumn(
        "month", F.explode(calendar.months())
    )
    aggregates = [
        _monthly_totals(spark, source, [name], calendar)
        for name in ("total_revenue", "total_sessions")
    ]
    monthly_df = drill_across(spine_df, aggregates, spine_df.columns).withColumns(
        {
            "prior_revenue": previous_value("revenue", "month", ["selection"]),
            "prior_sessions": previous_value("sessions", "month", ["selection"]),
            "year_revenue": year_to_date("revenue", "month", ["selection"]),
        }
    )
    return monthly_df.select(
        "selection",
        month_label("month").alias("year_month"),
        measure("total_revenue", "revenue"),
        measure("revenue_mom_pct"),
        measure("revenue_ytd"),
        measure("total_sessions", "sessions"),
        measure("sessions_mom_pct"),
    )


def division_revenue_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return each division's coordinates, revenue, rank, label and share of all revenue (including unassigned orders)."""
    revenue_df = partial_totals(
        read_table(spark, source, "fact_sales"), ["revenue"], ["division_id"]
    )
    revenue_df = revenue_df.withColumn("market_revenue", group_total("revenue"))
    divisions_df = read_table(spark, source, "dim_division").join(
        revenue_df, "division_id", "left"
    )
    return divisions_df.select(
        "division_name",
        "latitude",
        "longitude",
        "revenue",
        rank_members("revenue").alias("revenue_rank"),
        measure("revenue_share_pct"),
        format_amount("revenue").alias("revenue_label"),
    )


def district_revenue_rank(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return monthly and overall revenue and rank for every district in ``dim_district``, even those with no sales."""
    keys = [*_DISTRICT_KEYS, "year_month"]
    sales_df = _with_month(read_table(spark, source, "fact_sales"), calendar)
    partial_df = partial_totals(sales_df, ["revenue"], [*_DISTRICT_KEYS, "month"])
    revenue_df = merge_totals(
        with_total_member(partial_df, "year_month", month_label("month")),
        ["revenue"],
        keys,
    )
    spine_df = read_table(spark, source, "dim_district").withColumn(
        "year_month", _explode_months_with_total(calendar)
    )
    return spine_df.join(revenue_df, keys, "left").select(
        "district_id",
        "year_month",
        *_DISTRICT_KEYS,
        measure("total_revenue", "revenue"),
        rank_members("revenue", ["year_month"]).alias("revenue_rank"),
    )


def customer_value_slices(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per customer by segment and by acquisition channel, for every selection.

    The slicer filters orders but not customers, so the customer count is the same in every selection.
    """
    attributes = ["customer_segment", "acquisition_channel"]
    keys = ["attribute", "member"]
    customers_df = read_table(spark, source, "dim_customer").select(
        "customer_id", *attributes
    )
    counts_df = partial_totals(
        customers_df.unpivot([], attributes, *keys), ["customers"], keys
    )

    spend_df = partial_totals(
        read_table(spark, source, "fact_sales"),
        ["revenue"],
        ["customer_id", "division_id"],
    )
    spend_df = spend_df.join(customers_df, "customer_id").unpivot(
        ["division_id", "revenue"], attributes, *keys
    )
    revenue_df = merge_per_selection(spark, source, spend_df, ["revenue"], keys)

    merged_df = merge_aggregates(
        [cross_join_members(counts_df, slicer_choices(spark, source)), revenue_df],
        ["selection", *keys],
    )
    return merged_df.select(
        "selection",
        *keys,
        *map(measure, ["total_customers", "total_revenue", "revenue_per_customer"]),
    )


def soil_trend(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return average soil moisture and pH per selection and month with readings, plus the seasonal moisture target."""
    measures = ["avg_soil_moisture_pct", "avg_soil_ph"]
    return _monthly_totals(spark, source, measures, calendar).select(
        "selection",
        month_label("month").alias("year_month"),
        *map(measure, measures),
        moisture_target("month").alias("moisture_target_pct"),
    )


def _with_category_rollup(partial_df: DataFrame) -> DataFrame:
    exploded_df = partial_df.withColumn("is_total", F.explode(F.lit([False, True])))
    return exploded_df.withColumn(
        "category", F.when(~F.col("is_total"), F.col("category"))
    )


def support_overview(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return ticket volume, resolution rate and post-fix resolution time improvement, per category and overall."""
    [(table, total_names)] = group_totals_by_pass(SUPPORT_MEASURES)
    partial_df = partial_totals(
        read_table(spark, source, table), total_names, ["category"], calendar
    )
    keys = ["is_total", "category"]
    total_row_df = spark.range(1, numPartitions=1).select(F.lit(True).alias("is_total"))
    merged_df = merge_aggregates(
        [
            merge_totals(_with_category_rollup(partial_df), total_names, keys),
            total_row_df,
        ],
        keys,
    )
    return merged_df.select(*keys, *map(measure, SUPPORT_MEASURES)).fillna(
        0, ["total_tickets", "tickets_resolved_pct"]
    )


def support_page(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return ``support_overview`` per selection. A selection with no tickets has only a total row with null measures."""
    [(table, total_names)] = group_totals_by_pass(SUPPORT_MEASURES)
    partial_df = partial_totals(
        read_table(spark, source, table),
        total_names,
        ["division_id", "category"],
        calendar,
    )
    keys = ["selection", "is_total", "category"]
    totals_df = merge_per_selection(
        spark, source, _with_category_rollup(partial_df), total_names, keys[1:]
    )
    merged_df = merge_aggregates(
        [totals_df, slicer_choices(spark, source).withColumn("is_total", F.lit(True))],
        keys,
    )
    return merged_df.select(*keys, *map(measure, SUPPORT_MEASURES))


def report_visuals(
    spark: SparkSession, source: Source, calendar: Calendar = CALENDAR
) -> dict[str, DataFrame]:
    """Return each chart's data points as ``selection``, ``member`` and ``measure_value``, dropping rows with nulls."""

    def aggregate_by_member(
        measure_name: str, member: str, dimension: str | None = None
    ) -> DataFrame:
        [(table, total_names)] = group_totals_by_pass([measure_name])
        join_keys = list(RELATIONSHIPS[dimension].keys) if dimension else []
        partial_df = partial_totals(
            read_table(spark, source, table), total_names, ["division_id", *join_keys]
        )
        if dimension:
            partial_df = partial_df.join(
                read_table(spark, source, dimension).select(*join_keys, member),
                join_keys,
            )
        return to_points(
            merge_per_selection(spark, source, partial_df, total_names, [member]),
            F.col(member),
            measure_name,
        )

    def to_points(totals_df: DataFrame, member: Column, measure_name: str) -> DataFrame:
        return totals_df.select(
            "selection", member.alias("member"), measure(measure_name, "measure_value")
        ).dropna()

    traffic_df = _monthly_totals(spark, source, ["conversion_rate_pct"], calendar)
    row_num = F.row_number().over(
        Window.partitionBy("selection").orderBy(F.desc("measure_value"), "member")
    )
    districts_df = aggregate_by_member(
        "total_revenue", "district_id", "dim_district"
    ).withColumn("place", row_num)
    visuals = {
        "sessions_by_month": to_points(
            traffic_df, month_label("month"), "total_sessions"
        ),
        "conversion_by_month": to_points(
            traffic_df, month_label("month"), "conversion_rate_pct"
        ),
        "revenue_by_division": aggregate_by_member("total_revenue", "listed_division"),
        "alert_rate_by_division": aggregate_by_member(
            "alert_rate_pct", "listed_division"
        ),
        "units_by_model": aggregate_by_member(
            "units_sold", "device_model", "dim_product"
        ),
        "top_districts": districts_df.filter(F.col("place") <= TOP_DISTRICTS).drop(
            "place"
        ),
    }
    value_as_double = F.col("measure_value").cast("double")
    return {
        name: chart_df.withColumn("measure_value", value_as_double)
        for name, chart_df in visuals.items()
    }
