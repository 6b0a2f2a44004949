"""Measure definitions.

A measure is a Spark SQL formula over totals, and a total is a sum or a count over one table. Totals can be
pre-aggregated at a fine grain and rolled up, so subtotals and additional slices need no extra fact table scan.
Values are not rounded. A total over no rows is null, as is a ratio with a zero denominator.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.model.calendar import CALENDAR, Calendar


class Scope(Enum):
    """The filter context of a total, relative to the requested grouping and filters."""

    AS_ASKED = auto()
    EITHER_PERIOD = auto()
    ANY_TICKET_DATE = auto()
    MONTH_BEFORE = auto()
    YEAR_TO_DATE = auto()
    ALL_DIVISIONS = auto()
    EACH_DIVISION = auto()
    EACH_DISTRICT = auto()


@dataclass(frozen=True)
class Total:
    """An additive aggregate over a table or, if ``distinct`` is set, a distinct count of the column in ``sql``."""

    table: str
    sql: str
    scope: Scope = Scope.AS_ASKED
    distinct: bool = False


@dataclass(frozen=True)
class Measure:
    """A formula and the totals it references. The measure has a value only where its first total has rows."""

    formula: str
    totals: tuple[str, ...]


SALES = "fact_sales"
TRAFFIC = "fact_web_traffic"
READINGS = "fact_iot_readings"
TICKETS = "fact_support_tickets"

# Traffic periods are limited to the calendar's date range, while tickets are split at the cutover with no date bounds.
_PRE_CUTOVER_FILTER = (
    "FILTER (WHERE date >= {start} AND date <= {end} AND date < {cutover})"
)
_POST_CUTOVER_FILTER = (
    "FILTER (WHERE date >= {start} AND date <= {end} AND date >= {cutover})"
)


def _mean_totals(
    name: str, table: str, value_sql: str, scope: Scope = Scope.AS_ASKED
) -> dict[str, Total]:
    return {
        f"{name}_{agg}": Total(table, f"{agg}(nanvl({value_sql}, NULL))", scope)
        for agg in ("sum", "count")
    }


TOTALS = {
    "revenue": Total(SALES, "sum(total_amount_bdt)"),
    "orders": Total(SALES, "count(*)"),
    "units": Total(SALES, "sum(quantity)"),
    "prior_revenue": Total(SALES, "sum(total_amount_bdt)", Scope.MONTH_BEFORE),
    "year_revenue": Total(SALES, "sum(total_amount_bdt)", Scope.YEAR_TO_DATE),
    "market_revenue": Total(SALES, "sum(total_amount_bdt)", Scope.ALL_DIVISIONS),
    "division_revenues": Total(SALES, "sum(total_amount_bdt)", Scope.EACH_DIVISION),
    "district_revenues": Total(SALES, "sum(total_amount_bdt)", Scope.EACH_DISTRICT),
    "sessions": Total(TRAFFIC, "sum(sessions)"),
    "conversions": Total(TRAFFIC, "sum(conversions)"),
    **_mean_totals("bounce", TRAFFIC, "bounce_rate_pct"),
    "prior_sessions": Total(TRAFFIC, "sum(sessions)", Scope.MONTH_BEFORE),
    "pre_sessions": Total(
        TRAFFIC, f"sum(sessions) {_PRE_CUTOVER_FILTER}", Scope.EITHER_PERIOD
    ),
    "post_sessions": Total(
        TRAFFIC, f"sum(sessions) {_POST_CUTOVER_FILTER}", Scope.EITHER_PERIOD
    ),
    "pre_conversions": Total(
        TRAFFIC, f"sum(conversions) {_PRE_CUTOVER_FILTER}", Scope.EITHER_PERIOD
    ),
    "post_conversions": Total(
        TRAFFIC, f"sum(conversions) {_POST_CUTOVER_FILTER}", Scope.EITHER_PERIOD
    ),
    "devices": Total(READINGS, "device_id", distinct=True),
    "readings": Total(READINGS, "count(*)"),
    "alerts": Total(READINGS, "count_if(alert_flag)"),
    **_mean_totals("moisture", READINGS, "soil_moisture_pct"),
    **_mean_totals("ph", READINGS, "soil_ph"),
    "tickets": Total(TICKETS, "count(*)"),
    "resolved": Total(TICKETS, "count_if(status = 'Resolved')"),
    **_mean_totals("csat", TICKETS, "csat_score"),
    **_mean_totals("hours", TICKETS, "resolution_time_hrs"),
    **_mean_totals(
        "pre_hours",
        TICKETS,
        "if(date < {cutover}, resolution_time_hrs, NULL)",
        Scope.ANY_TICKET_DATE,
    ),
    **_mean_totals(
        "post_hours",
        TICKETS,
        "if(date >= {cutover}, resolution_time_hrs, NULL)",
        Scope.ANY_TICKET_DATE,
    ),
    "customers": Total("dim_customer", "count(*)"),
}


def _total_measure(name: str, data_type: str = "bigint") -> Measure:
    return Measure(f"CAST({name} AS {data_type})", (name,))


def _ratio_measure(numerator: str, denominator: str, scale: int = 1) -> Measure:
    return Measure(
        f"try_divide(double({scale} * {numerator}), {denominator})",
        (numerator, denominator),
    )


def _mean_measure(name: str) -> Measure:
    return _ratio_measure(f"{name}_sum", f"{name}_count")


def _pct_change_measure(
    before: Measure, after: Measure, *, decrease: bool = False
) -> Measure:
    """Build a percent change measure. A null ``after`` is treated as zero, while a null ``before`` yields null."""
    old = before.formula
    new = f"coalesce({after.formula}, 0)"
    difference = f"{old} - {new}" if decrease else f"{new} - {old}"
    return Measure(
        f"try_divide(100 * double({difference}), {old})", before.totals + after.totals
    )


def _rank_measure(peer_revenues: str) -> Measure:
    return Measure(
        f"1 + array_size(filter({peer_revenues}, peer -> peer > coalesce(revenue, 0)))",
        (peer_revenues, "revenue"),
    )


_REVENUE = _total_measure("revenue", "decimal(28,2)")
_PRE_RATE = _ratio_measure("pre_conversions", "pre_sessions", 100)
_POST_RATE = _ratio_measure("post_conversions", "post_sessions", 100)

MEASURES = {
    "total_revenue": _REVENUE,
    "total_orders": _total_measure("orders"),
    "units_sold": _total_measure("units"),
    "avg_order_value": _ratio_measure("revenue", "orders"),
    "total_sessions": _total_measure("sessions"),
    "total_conversions": _total_measure("conversions"),
    "conversion_rate_pct": _ratio_measure("conversions", "sessions", 100),
    "avg_bounce_rate_pct": _mean_measure("bounce"),
    "active_devices": Measure("nullif(devices, 0)", ("devices",)),
    "alert_rate_pct": _ratio_measure("alerts", "readings", 100),
    "avg_soil_moisture_pct": _mean_measure("moisture"),
    "avg_soil_ph": _mean_measure("ph"),
    "total_tickets": _total_measure("tickets"),
    "avg_resolution_hrs": _mean_measure("hours"),
    "avg_csat": _mean_measure("csat"),
    "total_customers": _total_measure("customers"),
    "revenue_per_customer": _ratio_measure("revenue", "customers"),
    "sessions_pre": _total_measure("pre_sessions"),
    "sessions_post": _total_measure("post_sessions"),
    "conversion_rate_pre_pct": _PRE_RATE,
    "conversion_rate_post_pct": _POST_RATE,
    "conversion_lift_pct": _pct_change_measure(_PRE_RATE, _POST_RATE),
    # Compares totals, not daily averages, so a shorter post period can make this negative even when traffic grew.
    "total_traffic_lift_pct": _pct_change_measure(
        _total_measure("pre_sessions"), _total_measure("post_sessions")
    ),
    "revenue_mom_pct": _pct_change_measure(
        _total_measure("prior_revenue", "decimal(28,2)"), _REVENUE
    ),
    "revenue_ytd": _total_measure("year_revenue", "decimal(38,2)"),
    "sessions_mom_pct": _pct_change_measure(
        _total_measure("prior_sessions"), _total_measure("sessions")
    ),
    "division_revenue_rank": _rank_measure("division_revenues"),
    "district_revenue_rank": _rank_measure("district_revenues"),
    "revenue_share_pct": _ratio_measure("revenue", "market_revenue", 100),
    "tickets_resolved_pct": _ratio_measure("resolved", "tickets", 100),
    "resolution_pre_hrs": _mean_measure("pre_hours"),
    "resolution_post_hrs": _mean_measure("post_hours"),
    "resolution_improvement_pct": _pct_change_measure(
        _mean_measure("pre_hours"), _mean_measure("post_hours"), decrease=True
    ),
}


def measure(name: str, alias: str | None = None) -> Column:
    """Return a measure as a column expression for a DataFrame that contains its totals."""
    return F.expr(MEASURES[name].formula).alias(alias or name)


def group_totals_by_pass(measures: Iterable[str]) -> list[tuple[str, list[str]]]:
    """Group the totals required by the measures into ``(table, total names)`` pairs, one per aggregation pass.

    Each distinct count gets its own pass, since sums computed with it would be shuffled once per distinct value.
    """
    groups: dict[tuple[str, str], list[str]] = {}
    for name in dict.fromkeys(
        total for measure_name in measures for total in MEASURES[measure_name].totals
    ):
        groups.setdefault(
            (TOTALS[name].table, name if TOTALS[name].distinct else ""), []
        ).append(name)
    return [(table, names) for (table, _), names in groups.items()]


def partial_totals(
    df: DataFrame,
    total_names: Sequence[str],
    grain: Sequence[str],
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Pre-aggregate one group of totals at a fine grain. For a distinct count, keep the distinct values instead."""
    if TOTALS[total_names[0]].distinct:
        return df.select(
            *grain, F.col(TOTALS[total_names[0]].sql).alias(total_names[0])
        ).distinct()
    date_literals = {
        name: f"DATE'{getattr(calendar, name)}'" for name in ("start", "end", "cutover")
    }
    aggregates = [
        F.expr(TOTALS[name].sql.format(**date_literals)).alias(name)
        for name in total_names
    ]
    # Group by a constant when the grain is empty, so that empty input yields no rows instead of zero counts.
    return df.groupBy(*grain or [F.lit(True)]).agg(*aggregates)


def merge_totals(
    partial_df: DataFrame, total_names: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Roll up partial totals to a coarser grain."""
    agg_func = F.count_distinct if TOTALS[total_names[0]].distinct else F.sum
    return partial_df.groupBy(*group_by).agg(
        *[agg_func(name).alias(name) for name in total_names]
    )
