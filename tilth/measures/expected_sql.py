"""DuckDB reference queries that compute the expected report tables for the tests."""

from tilth.functions.expected_sql import (
    IN_CALENDAR_SQL,
    IS_POST_CUTOVER_SQL,
    YEAR_MONTH_SQL,
    CALENDAR_MONTHS_SQL,
    DIVISION_SELECTIONS_SQL,
    nan_to_null_sql,
    rounded_ratio_sql,
    union_all,
)

_REVENUE = "sum(total_amount_bdt)::DECIMAL(28, 2)"
_POOLED_RATE = "100 * sum(conversions) / nullif(sum(sessions), 0)"
_ALERT_RATE = "100 * count(*) FILTER (alert_flag) / count(*)"
_MONTH_LIST = f"(SELECT list(year_month) FROM {CALENDAR_MONTHS_SQL})"


def _selected_rows_sql(fact_table: str) -> str:
    """Build a subquery that returns each fact row once per division selection that includes it."""
    return f"(SELECT * FROM {fact_table} JOIN {DIVISION_SELECTIONS_SQL} ON chosen_id IS NULL OR division_id = chosen_id)"


def _cube_join_sql(fact_table: str, aggregates: str) -> str:
    rows_sql = f"(SELECT *, unnest([{YEAR_MONTH_SQL}, 'All']) AS year_month FROM {_selected_rows_sql(fact_table)})"
    cube_sql = (
        f"(SELECT selection, year_month, {aggregates} FROM {rows_sql} GROUP BY 1, 2)"
    )
    return f"LEFT JOIN {cube_sql} USING (selection, year_month)"


_SALES_FIGURES = f"""{_REVENUE} AS total_revenue, count(*) AS total_orders, sum(quantity)::BIGINT AS units_sold,
    total_revenue::DOUBLE / total_orders AS avg_order_value"""
_TRAFFIC_FIGURES = f"""sum(sessions)::BIGINT AS total_sessions, sum(conversions)::BIGINT AS total_conversions,
    {_POOLED_RATE} AS conversion_rate_pct, avg({nan_to_null_sql("bounce_rate_pct")}) AS avg_bounce_rate_pct"""
_SOIL_FIGURES = f"""avg({nan_to_null_sql("soil_moisture_pct")}) AS avg_soil_moisture_pct,
    avg({nan_to_null_sql("soil_ph")}) AS avg_soil_ph"""
_READING_FIGURES = f"""nullif(count(DISTINCT device_id), 0) AS active_devices, {_ALERT_RATE} AS alert_rate_pct,
    {_SOIL_FIGURES}"""
_TICKET_FIGURES = f"""count(*) AS total_tickets, avg({nan_to_null_sql("resolution_time_hrs")}) AS avg_resolution_hrs,
    avg(csat_score) AS avg_csat"""

MEASURE_CUBE_SQL = f"""
SELECT * FROM (SELECT selection, unnest({_MONTH_LIST} || ['All']) AS year_month FROM {DIVISION_SELECTIONS_SQL})
{_cube_join_sql("fact_sales", _SALES_FIGURES)}
{_cube_join_sql("fact_web_traffic", _TRAFFIC_FIGURES)}
{_cube_join_sql("fact_iot_readings", _READING_FIGURES)}
{_cube_join_sql("fact_support_tickets", _TICKET_FIGURES)}"""

EXECUTIVE_CARDS_SQL = f"""
SELECT selection, total_revenue, units_sold, conversion_rate_pct, total_sessions, active_devices, avg_csat
FROM ({MEASURE_CUBE_SQL}) WHERE year_month = 'All'"""


def _slice(name: str) -> str:
    def filter_for_slice(slice_name: str, condition: str) -> str:
        return f"({condition})" if name in (slice_name, "combined") else "true"

    season_filter = filter_for_slice(
        "season", f"{IN_CALENDAR_SQL} AND month(date) IN (11, 12, 1, 2)"
    )
    division_filter = filter_for_slice(
        "intensity",
        "division_id IN (SELECT division_id FROM dim_division WHERE agri_intensity = 'High')",
    )
    tier_filter = filter_for_slice(
        "tier",
        "product_id IN (SELECT product_id FROM dim_product WHERE category = 'Top')",
    )
    smallholders_sql = "SELECT customer_id FROM dim_customer WHERE customer_segment = 'Smallholder (<2 acre)'"
    segment_filter = filter_for_slice("segment", f"customer_id IN ({smallholders_sql})")
    common_filter = f"{season_filter} AND {division_filter}"
    return f"""
        SELECT '{name}' AS slice_name, {_REVENUE} AS total_revenue, nullif(count(*), 0) AS total_orders,
               (SELECT sum(sessions)::BIGINT FROM fact_web_traffic WHERE {common_filter}) AS total_sessions,
               (SELECT nullif(count(DISTINCT device_id), 0) FROM fact_iot_readings WHERE {common_filter} AND {segment_filter})
                   AS active_devices,
               (SELECT nullif(count(*), 0) FROM fact_support_tickets WHERE {common_filter} AND {segment_filter}) AS total_tickets,
               (SELECT nullif(count(*), 0) FROM dim_customer WHERE {segment_filter}) AS total_customers
        FROM fact_sales WHERE {common_filter} AND {tier_filter} AND {segment_filter}"""


SLICED_MEASURES_SQL = f"""
SELECT *, total_revenue::DOUBLE / total_customers AS revenue_per_customer
FROM ({union_all([_slice(name) for name in ("none", "season", "intensity", "tier", "segment", "combined")])})"""

LAUNCH_MEASURES_SQL = f"""
WITH periods AS (
    SELECT selection, {IS_POST_CUTOVER_SQL} AS post, sum(sessions)::BIGINT AS visits, {_POOLED_RATE} AS rate
    FROM {_selected_rows_sql("fact_web_traffic")} WHERE {IN_CALENDAR_SQL} GROUP BY 1, 2)
SELECT s.selection, a.visits AS sessions_pre, b.visits AS sessions_post, a.rate AS conversion_rate_pre_pct,
       b.rate AS conversion_rate_post_pct,
       100 * (coalesce(b.rate, 0) - a.rate) / nullif(a.rate, 0) AS conversion_lift_pct,
       100 * (coalesce(b.visits, 0) - a.visits) / nullif(a.visits, 0) AS total_traffic_lift_pct
FROM {DIVISION_SELECTIONS_SQL} AS s LEFT JOIN periods a ON a.selection = s.selection AND NOT a.post
LEFT JOIN periods b ON b.selection = s.selection AND b.post"""


def _growth_sql(column: str) -> str:
    previous = f"lag({column}) OVER (PARTITION BY selection ORDER BY year_month)"
    return f"100 * (coalesce({column}, 0) - {previous})::DOUBLE / nullif({previous}, 0)"


TIME_INTELLIGENCE_SQL = f"""
SELECT selection, year_month, total_revenue AS revenue, {_growth_sql("total_revenue")} AS revenue_mom_pct,
       sum(total_revenue) OVER (PARTITION BY selection, year_month[:4] ORDER BY year_month) AS revenue_ytd,
       total_sessions AS sessions, {_growth_sql("total_sessions")} AS sessions_mom_pct
FROM ({MEASURE_CUBE_SQL}) WHERE year_month <> 'All'"""

DIVISION_REVENUE_MAP_SQL = f"""
WITH divisions AS (
    SELECT *, (SELECT {_REVENUE} FROM fact_sales s WHERE s.division_id = d.division_id) AS revenue FROM dim_division d)
SELECT division_name, latitude, longitude, revenue,
       (rank() OVER (ORDER BY coalesce(revenue, 0) DESC))::INTEGER AS revenue_rank,
       100 * revenue::DOUBLE / nullif((SELECT {_REVENUE} FROM fact_sales), 0) AS revenue_share_pct,
       format('BDT {{:,}}', {rounded_ratio_sql("revenue", "1", 0, half_even=True)}::BIGINT) AS revenue_label
FROM divisions"""

DISTRICT_REVENUE_RANK_SQL = f"""
WITH cells AS (
    SELECT district_id, year_month, district_name, division_name,
           (SELECT {_REVENUE} FROM fact_sales s WHERE s.district_name = d.district_name
            AND s.division_name = d.division_name AND (year_month = 'All' OR year_month = {YEAR_MONTH_SQL})) AS revenue
    FROM (SELECT *, unnest({_MONTH_LIST} || ['All']) AS year_month FROM dim_district) AS d)
SELECT *, (rank() OVER (PARTITION BY year_month ORDER BY coalesce(revenue, 0) DESC))::INTEGER AS revenue_rank
FROM cells"""


def _customer_value_sql(attribute: str) -> str:
    return f"""
        SELECT selection, '{attribute}' AS attribute, {attribute} AS member,
               count(DISTINCT customer_id) AS total_customers, {_REVENUE} AS total_revenue,
               total_revenue::DOUBLE / total_customers AS revenue_per_customer
        FROM (SELECT *, unnest((SELECT list(selection) FROM {DIVISION_SELECTIONS_SQL})) AS selection FROM dim_customer)
        LEFT JOIN {_selected_rows_sql("fact_sales")} USING (selection, customer_id) GROUP BY 1, 2, 3"""


CUSTOMER_VALUE_SLICES_SQL = union_all(
    [
        _customer_value_sql("customer_segment"),
        _customer_value_sql("acquisition_channel"),
    ]
)

SOIL_TREND_SQL = f"""
SELECT selection, {YEAR_MONTH_SQL} AS year_month, {_SOIL_FIGURES},
       CASE WHEN min(month(date)) BETWEEN 3 AND 6 THEN 35 WHEN min(month(date)) BETWEEN 7 AND 10 THEN 55 ELSE 28 END
           AS moisture_target_pct
FROM {_selected_rows_sql("fact_iot_readings")} WHERE {IN_CALENDAR_SQL} GROUP BY 1, 2"""

SUPPORT_OVERVIEW_SQL = f"""
SELECT grouping(category) = 1 AS is_total, category, count(*) AS total_tickets,
       coalesce(100 * count(*) FILTER (status = 'Resolved') / nullif(count(*), 0), 0) AS tickets_resolved_pct,
       avg(hours) AS avg_resolution_hrs, avg(hours) FILTER (NOT {IS_POST_CUTOVER_SQL}) AS resolution_pre_hrs,
       avg(hours) FILTER ({IS_POST_CUTOVER_SQL}) AS resolution_post_hrs,
       100 * (resolution_pre_hrs - coalesce(resolution_post_hrs, 0)) / nullif(resolution_pre_hrs, 0)
           AS resolution_improvement_pct
FROM (SELECT *, {nan_to_null_sql("resolution_time_hrs")} AS hours FROM fact_support_tickets) GROUP BY ROLLUP (category)"""

SUPPORT_PAGE_SQL = f"""
WITH figures AS (
    SELECT selection, grouping(category) = 1 AS is_total, category, count(*) AS total_tickets,
           100 * count(*) FILTER (status = 'Resolved') / count(*) AS tickets_resolved_pct,
           avg(hours) AS avg_resolution_hrs, avg(hours) FILTER (NOT {IS_POST_CUTOVER_SQL}) AS resolution_pre_hrs,
           avg(hours) FILTER ({IS_POST_CUTOVER_SQL}) AS resolution_post_hrs,
           100 * (resolution_pre_hrs - coalesce(resolution_post_hrs, 0)) / nullif(resolution_pre_hrs, 0)
               AS resolution_improvement_pct
    FROM (SELECT *, {nan_to_null_sql("resolution_time_hrs")} AS hours FROM {_selected_rows_sql("fact_support_tickets")})
    GROUP BY selection, ROLLUP (category))
SELECT * FROM figures
UNION ALL BY NAME SELECT selection, true AS is_total FROM {DIVISION_SELECTIONS_SQL} ANTI JOIN figures USING (selection)"""


def _visual_sql(name: str, member: str, value: str, from_clause: str) -> str:
    return f"""
        SELECT selection, '{name}' AS visual, {member} AS member, ({value})::DOUBLE AS measure_value
        FROM {from_clause} GROUP BY 1, 2, 3 HAVING measure_value IS NOT NULL"""


_CALENDAR_TRAFFIC = f"{_selected_rows_sql('fact_web_traffic')} WHERE {IN_CALENDAR_SQL}"
_SALES = _selected_rows_sql("fact_sales")
_READINGS = _selected_rows_sql("fact_iot_readings")
_DIVISION = "dim_division d USING (division_id)"
_DISTRICT = "dim_district d USING (district_name, division_name)"

REPORT_VISUALS_SQL = union_all(
    [
        _visual_sql(
            "sessions_by_month", YEAR_MONTH_SQL, "sum(sessions)", _CALENDAR_TRAFFIC
        ),
        _visual_sql(
            "conversion_by_month", YEAR_MONTH_SQL, _POOLED_RATE, _CALENDAR_TRAFFIC
        ),
        _visual_sql(
            "revenue_by_division",
            "d.division_name",
            _REVENUE,
            f"{_SALES} JOIN {_DIVISION}",
        ),
        _visual_sql(
            "alert_rate_by_division",
            "d.division_name",
            _ALERT_RATE,
            f"{_READINGS} JOIN {_DIVISION}",
        ),
        _visual_sql(
            "units_by_model",
            "d.device_model",
            "sum(quantity)",
            f"{_SALES} JOIN dim_product d USING (product_id)",
        ),
        _visual_sql(
            "top_districts", "d.district_id", _REVENUE, f"{_SALES} JOIN {_DISTRICT}"
        )
        + " QUALIFY row_number() OVER (PARTITION BY selection ORDER BY measure_value DESC, member) <= 10",
    ]
)
