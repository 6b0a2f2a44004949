"""Reconcile KPIs from the SQL analyses, the dashboard and the BI report against the headline KPIs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.numeric import percent
from tilth.jobs.publishing import headline_record
from tilth.measures.reports import executive_cards, launch_measures
from tilth.model.calendar import CALENDAR, SITE_PERIODS, Calendar
from tilth.model.rules import ALL
from tilth.operators.rows import union_with_labels
from tilth.plans.dashboard import division_summary, kpi_cards, monthly_trend
from tilth.plans.launch import launch_impact
from tilth.plans.sales import regional_sales
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import Source, write_json


def _aggregate_kpis(
    df: DataFrame, name: str = "source_value", **kpis: Column
) -> DataFrame:
    """Evaluate each KPI's aggregate expression over ``df`` and unpivot to one row per KPI."""
    kpis_df = df.agg(*[expr.cast("double").alias(kpi) for kpi, expr in kpis.items()])
    return kpis_df.unpivot([], list(kpis), "kpi", name)


def _get_unfiltered_kpis(cards_df: DataFrame, **kpi_columns: str) -> DataFrame:
    return _aggregate_kpis(
        cards_df.filter(F.col("selection") == ALL),
        **{kpi: F.max(name) for kpi, name in kpi_columns.items()},
    )


def _compute_lift(metric: str) -> Column:
    pre, post = (
        F.max(F.when(F.col("period_flag") == period, F.col(metric)))
        for period in SITE_PERIODS
    )
    return percent(post - pre, pre)


def kpi_reconciliation(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    tolerance: float = 0.5,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Compare published revenue, device counts and lifts with the headline KPIs, and write ``out/reconciliation``.

    Each source has its own metric definitions and rounding, so some mismatches are expected, such as a lift based on
    totals versus one based on daily averages. The report flags them before users notice; mismatches don't fail the job.
    """
    headline_df = _aggregate_kpis(
        headline_record(spark, source, calendar),
        "headline_value",
        revenue=F.max("total_revenue_bdt"),
        devices=F.max("total_devices_deployed"),
        conversion_lift=F.max("conversion_rate_lift_pct"),
        traffic_lift=F.max("visitor_traffic_lift_pct"),
    )
    launch_measures_df = launch_measures(spark, source, calendar)
    launch_impact_df = launch_impact(spark, source, calendar)
    kpis_by_source = {
        "kpi_cards": _get_unfiltered_kpis(
            kpi_cards(spark, source), revenue="revenue_bdt", devices="active_devices"
        ),
        "executive_cards": _get_unfiltered_kpis(
            executive_cards(spark, source),
            revenue="total_revenue",
            devices="active_devices",
        ),
        "regional_sales": _aggregate_kpis(
            regional_sales(spark, source), revenue=F.sum("total_revenue_bdt")
        ),
        "monthly_trend": _aggregate_kpis(
            monthly_trend(spark, source), revenue=F.sum("revenue_bdt")
        ),
        "division_summary": _aggregate_kpis(
            division_summary(spark, source), revenue=F.sum("revenue_bdt")
        ),
        "launch_measures": _get_unfiltered_kpis(
            launch_measures_df,
            conversion_lift="conversion_lift_pct",
            traffic_lift="total_traffic_lift_pct",
        ),
        "launch_impact": _aggregate_kpis(
            launch_impact_df,
            conversion_lift=_compute_lift("conversion_rate_pct"),
            traffic_lift=_compute_lift("avg_daily_sessions"),
        ),
    }
    is_within_tolerance = (
        F.abs(F.col("source_value") - F.col("headline_value")) <= tolerance
    ).alias("agrees")
    comparison_df = union_with_labels(kpis_by_source, "source").join(headline_df, "kpi")
    report_df = comparison_df.select(
        "kpi", "source", "headline_value", "source_value", is_within_tolerance
    ).orderBy("kpi", "source")
    return write_json(
        report_df, f"{out or new_scratch_path(spark, 'release')}/reconciliation"
    )
