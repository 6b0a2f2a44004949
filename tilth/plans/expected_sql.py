"""DuckDB reference queries that define the expected results of this package's analyses in tests."""

from tilth.functions.expected_sql import (
    CALENDAR_DAYS_SQL,
    DISTINCT_READINGS_SQL,
    IN_CALENDAR_SQL,
    IS_POST_CUTOVER_SQL,
    YEAR_MONTH_SQL,
    DIVISION_SELECTIONS_SQL,
    nan_to_null_sql,
    rounded_ratio_sql,
    rounded_mean_sql,
    to_decimal_sql,
)


def _sales_by_sql(keys: str) -> str:
    return f"""(
        SELECT {keys}, count(*) AS orders, count(total_amount_bdt) AS billed, sum(quantity)::BIGINT AS units,
               sum(total_amount_bdt)::DECIMAL(28, 2) AS revenue
        FROM fact_sales GROUP BY ALL)"""


def _traffic_by_sql(keys: str, condition: str = "true") -> str:
    return f"""(
        SELECT {keys}, coalesce(sum(sessions), 0)::BIGINT AS sessions,
               coalesce(sum(conversions), 0)::BIGINT AS conversions
        FROM fact_web_traffic WHERE {condition} GROUP BY ALL)"""


_BY_MONTH = f"{YEAR_MONTH_SQL} AS year_month"
_REVENUE_SHARE = rounded_ratio_sql("100 * revenue", "sum(revenue) OVER ()", 1)
_SITE_PERIOD = f"CASE WHEN {IS_POST_CUTOVER_SQL} THEN 'Post-UX Overhaul' ELSE 'Pre-UX Overhaul' END"
_SUPPORT_PERIOD = f"if({IS_POST_CUTOVER_SQL}, 'Post-Process Fix', 'Pre-Process Fix')"

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH months AS {_sales_by_sql(_BY_MONTH)},
compared AS (
    SELECT *, (SELECT arg_max_null(revenue, year_month) FROM months AS past WHERE past.year_month < months.year_month)
           AS previous
    FROM months)
SELECT year_month, revenue AS revenue_bdt, orders,
       {rounded_ratio_sql("100 * (revenue - previous)", "previous", 1)} AS mom_growth_pct
FROM compared ORDER BY year_month NULLS FIRST"""

REGIONAL_SALES_SQL = f"""
SELECT division_name, orders AS total_orders, units AS units_sold, revenue AS total_revenue_bdt,
       {rounded_ratio_sql("revenue", "billed", 0)}::BIGINT AS avg_order_value_bdt, {_REVENUE_SHARE} AS pct_of_total_revenue
FROM {_sales_by_sql("division_name")} ORDER BY revenue DESC NULLS LAST"""

REVENUE_BY_DIVISION_SQL = f"""
WITH bars AS (
    SELECT division_name, coalesce(revenue, 0) AS revenue_bdt
    FROM {_sales_by_sql("division_name")} WHERE division_name IS NOT NULL)
SELECT *, format('BDT {{:,}}', {rounded_ratio_sql("revenue_bdt", "1", 0, half_even=True)}::BIGINT) AS bar_label,
       format('BDT {{:,.1f}}M', {rounded_ratio_sql("revenue_bdt", "1000000", 1, half_even=True)}) AS axis_label
FROM bars ORDER BY revenue_bdt DESC, division_name"""

PRODUCT_MIX_SQL = f"""
SELECT device_model, units AS units_sold, revenue AS revenue_bdt, {_REVENUE_SHARE} AS pct_of_revenue
FROM {_sales_by_sql("device_model")} ORDER BY revenue DESC NULLS LAST"""

DEVICE_UNIT_MIX_SQL = f"""
SELECT device_model, coalesce(units, 0) AS units_sold,
       {rounded_ratio_sql("100 * coalesce(units, 0)", "sum(units) OVER ()", 0, half_even=True)}::BIGINT AS unit_share_pct
FROM {_sales_by_sql("device_model")} WHERE device_model IS NOT NULL ORDER BY units_sold DESC"""

TOP_DISTRICTS_SQL = f"""
SELECT district_name, division_name, orders AS total_orders, revenue AS total_revenue_bdt
FROM {_sales_by_sql("district_name, division_name")}
ORDER BY revenue DESC NULLS LAST, district_name NULLS LAST, division_name NULLS LAST LIMIT 10"""

SENSOR_UNITS_SHIPPED_SQL = f"""
WITH lists AS (
    SELECT *, [trim(piece, ' ') FOR piece IN string_split(sensors_included, ',') IF trim(piece, ' ') <> ''] AS pieces
    FROM dim_product LEFT JOIN {_sales_by_sql("product_id")} USING (product_id)),
sensors AS (
    SELECT product_id, generate_subscripts(pieces, 1)::INTEGER AS sensor_no, unnest(pieces) AS sensor, device_model,
           coalesce(units, 0) AS units_shipped
    FROM lists)
SELECT *, (sum(units_shipped) OVER (PARTITION BY sensor))::BIGINT AS sensor_total FROM sensors"""

ORDER_SURROGATE_KEYS_SQL = """
SELECT order_id, date, row_number() OVER (ORDER BY date NULLS LAST, order_id) AS order_no,
       printf('ORD%05d', order_no) AS order_code
FROM fact_sales"""


def _customer_value_sql(attribute: str) -> str:
    return f"""
        SELECT {attribute}, count(*) AS customers, coalesce(sum(orders), 0)::BIGINT AS orders,
               {rounded_ratio_sql("sum(revenue)", "1", 0)}::BIGINT AS total_revenue_bdt,
               {rounded_ratio_sql("sum(revenue)", "count(*)", 0)}::BIGINT AS revenue_per_customer_bdt
        FROM dim_customer LEFT JOIN {_sales_by_sql("customer_id")} USING (customer_id) GROUP BY 1"""


SEGMENT_VALUE_SQL = f"{_customer_value_sql('customer_segment')} ORDER BY revenue_per_customer_bdt DESC NULLS LAST"

ACQUISITION_EFFICIENCY_SQL = f"""
SELECT * EXCLUDE (orders) FROM ({_customer_value_sql("acquisition_channel")})
ORDER BY revenue_per_customer_bdt DESC NULLS LAST"""

SIGNUP_COHORTS_SQL = f"""
WITH members AS (SELECT customer_id, strftime(signup_date, '%Y-%m') AS year_month FROM dim_customer)
SELECT members.year_month AS signup_month, count(*) AS new_customers,
       coalesce({rounded_ratio_sql("sum(revenue)", "1", 0)}, 0)::BIGINT AS revenue_from_orders_same_month
FROM members LEFT JOIN {_sales_by_sql(f"customer_id, {_BY_MONTH}")} USING (customer_id, year_month)
GROUP BY 1 ORDER BY 1 NULLS FIRST"""

COHORT_RETENTION_SQL = """
WITH members AS (SELECT * FROM dim_customer WHERE signup_date BETWEEN DATE '2025-01-01' AND DATE '2026-04-30'),
member_months AS (
    SELECT customer_id, signup_date, unnest(range(date_diff('month', signup_date, DATE '2026-04-30') + 1)) AS months
    FROM members),
cells AS (
    SELECT strftime(signup_date, '%Y-%m') AS signup_month, months::INTEGER AS month_offset,
           count(DISTINCT m.customer_id) AS cohort_size, count(DISTINCT s.customer_id) AS buyers,
           100 * buyers / cohort_size AS retention_pct,
           coalesce(sum(total_amount_bdt), 0)::DECIMAL(28, 2) AS revenue_bdt
    FROM member_months m
    LEFT JOIN fact_sales s ON s.customer_id = m.customer_id AND date_diff('month', signup_date, s.date) = months
    GROUP BY 1, 2)
SELECT *, sum(revenue_bdt) OVER (PARTITION BY signup_month ORDER BY month_offset) AS cumulative_revenue_bdt
FROM cells"""

CUSTOMER_360_SQL = """
SELECT customer_id, customer_segment, orders.*, fleet.*, support.*
FROM dim_customer c,
LATERAL (SELECT count(*) AS orders, coalesce(sum(total_amount_bdt), 0)::DECIMAL(28, 2) AS revenue_bdt,
                min(date) AS first_order_date, max(date) AS last_order_date
         FROM fact_sales f WHERE f.customer_id = c.customer_id) AS orders,
LATERAL (SELECT count(DISTINCT device_id) AS devices, count(DISTINCT reading_id) AS readings,
                count(DISTINCT reading_id) FILTER (alert_flag) AS alert_readings
         FROM fact_iot_readings f WHERE f.customer_id = c.customer_id) AS fleet,
LATERAL (SELECT count(*) AS tickets, avg(csat_score) AS avg_csat
         FROM fact_support_tickets f WHERE f.customer_id = c.customer_id) AS support"""

MONTHLY_TRAFFIC_SQL = f"""
SELECT *, {rounded_ratio_sql("100 * conversions", "sessions", 2, half_even=True)} AS conversion_rate_pct
FROM {_traffic_by_sql(_BY_MONTH, IN_CALENDAR_SQL)} ORDER BY year_month"""

CALENDAR_DIMENSION_SQL = f"""
SELECT date, year(date) AS year, month(date) AS month, monthname(date) AS month_name, {_BY_MONTH},
       'Q' || quarter(date) AS quarter, week(date) AS week, dayname(date) AS day_name,
       isodow(date) IN (5, 6) AS is_weekend,
       CASE WHEN month(date) BETWEEN 3 AND 6 THEN 'Kharif-1 (Pre-Monsoon/Boro)'
            WHEN month(date) BETWEEN 7 AND 10 THEN 'Kharif-2 (Monsoon/Aman)' ELSE 'Rabi (Winter)' END AS agri_season,
       {_SITE_PERIOD} AS period_flag,
       (SELECT count(*) FROM fact_web_traffic t WHERE t.date = days.date) AS traffic_rows
FROM {CALENDAR_DAYS_SQL} AS days"""

TRAFFIC_DENSE_GRID_SQL = f"""
WITH division_days AS (SELECT division_id, unnest((SELECT list(date) FROM {CALENDAR_DAYS_SQL})) AS date FROM dim_division),
grid AS (SELECT *, unnest((SELECT list(DISTINCT channel) FROM fact_web_traffic)) AS channel FROM division_days)
SELECT date, division_id, channel, count(traffic_id) AS source_rows, coalesce(sum(sessions), 0)::BIGINT AS sessions,
       coalesce(sum(conversions), 0)::BIGINT AS conversions
FROM grid LEFT JOIN fact_web_traffic USING (date, division_id, channel) WHERE channel IS NOT NULL GROUP BY ALL"""

LAUNCH_IMPACT_SQL = f"""
WITH periods AS (
    SELECT {_SITE_PERIOD} AS period_flag, count(DISTINCT date) AS days, sum(sessions) AS visits, sum(conversions) AS won
    FROM fact_web_traffic WHERE {IN_CALENDAR_SQL} GROUP BY 1)
SELECT period_flag, days AS days_in_period, visits::BIGINT AS total_sessions,
       {rounded_ratio_sql("visits", "days", 1)} AS avg_daily_sessions, won::BIGINT AS total_conversions,
       {rounded_ratio_sql("100 * won", "visits", 2)} AS conversion_rate_pct
FROM periods"""

_MEAN_RATE = rounded_mean_sql("conversion_rate_pct", 2, half_even=True)
_DAILY_SESSIONS = rounded_ratio_sql(
    "sum(sessions)", "count(DISTINCT date)", 2, half_even=True
)

PERIOD_SUMMARY_SQL = f"""
SELECT {_SITE_PERIOD} AS period_flag, {_MEAN_RATE} AS avg_conversion_rate_pct, {_DAILY_SESSIONS} AS avg_daily_sessions
FROM fact_web_traffic WHERE {IN_CALENDAR_SQL} GROUP BY 1"""

DAILY_CONVERSION_MEANS_SQL = f"""
SELECT date, {_SITE_PERIOD} AS period_flag, count(*) AS rate_rows, avg(conversion_rate_pct) AS mean_conversion_rate_pct
FROM fact_web_traffic WHERE {IN_CALENDAR_SQL} AND {nan_to_null_sql("conversion_rate_pct")} IS NOT NULL GROUP BY date"""

PERIOD_LIFT_SQL = f"""
WITH periods AS (
    SELECT channel, {IS_POST_CUTOVER_SQL} AS post, {_MEAN_RATE} AS rate, {_DAILY_SESSIONS} AS daily
    FROM fact_web_traffic WHERE {IN_CALENDAR_SQL} GROUP BY 1, 2),
paired AS (
    SELECT channel, max(rate) FILTER (NOT post) AS rate0, max(rate) FILTER (post) AS rate1,
           max(daily) FILTER (NOT post) AS daily0, max(daily) FILTER (post) AS daily1
    FROM periods GROUP BY 1)
SELECT channel, rate0 AS pre_rate_pct, rate1 AS post_rate_pct,
       {rounded_ratio_sql("100 * (rate1 - rate0)", "rate0", 1, half_even=True)} AS rate_lift_pct,
       daily0 AS pre_daily_sessions, daily1 AS post_daily_sessions,
       {rounded_ratio_sql("100 * (daily1 - daily0)", "daily0", 1, half_even=True)} AS traffic_lift_pct
FROM paired"""

DEVICE_HEALTH_SQL = f"""
SELECT division_name, count(*) AS total_readings, count(*) FILTER (alert_flag) AS alert_readings,
       {rounded_ratio_sql("100 * alert_readings", "total_readings", 2)} AS alert_rate_pct,
       {rounded_mean_sql("soil_moisture_pct", 1)} AS avg_soil_moisture_pct, {rounded_mean_sql("soil_ph", 2)} AS avg_soil_ph
FROM fact_iot_readings GROUP BY 1 ORDER BY 4 DESC"""

ALERT_TYPE_MIX_SQL = f"""
SELECT alert_type, count(*) AS alert_readings,
       {rounded_ratio_sql("100 * count(*)", "sum(count(*)) OVER ()", 0, half_even=True)}::BIGINT AS share_pct
FROM fact_iot_readings WHERE alert_flag AND alert_type <> 'None' GROUP BY 1 ORDER BY 2 DESC"""

TELEMETRY_MONTHLY_SQL = f"""
SELECT {_BY_MONTH}, division_name, {rounded_mean_sql("soil_moisture_pct", 1, half_even=True)} AS avg_soil_moisture_pct,
       {rounded_mean_sql("soil_ph", 2, half_even=True)} AS avg_soil_ph,
       {rounded_mean_sql("battery_pct", 1, half_even=True)} AS avg_battery_pct,
       {rounded_ratio_sql("100 * count(*) FILTER (alert_flag)", "count(alert_flag)", 2, half_even=True)} AS alert_rate_pct,
       count(DISTINCT device_id) AS active_devices
FROM fact_iot_readings WHERE division_name IS NOT NULL GROUP BY 1, 2"""

SOIL_PH_OUTLIERS_SQL = f"""
WITH compared AS (
    SELECT reading_id, device_id, {_BY_MONTH}, soil_ph, median({to_decimal_sql("soil_ph")}) OVER peers AS middle,
           count(*) OVER peers AS peer_readings
    FROM {DISTINCT_READINGS_SQL}
    WHERE division_name IS NOT NULL AND district_name IS NOT NULL AND {nan_to_null_sql("soil_ph")} IS NOT NULL
    WINDOW peers AS (PARTITION BY division_name, district_name, {YEAR_MONTH_SQL}))
SELECT reading_id, device_id, year_month, soil_ph, middle::DOUBLE AS median_ph,
       ({to_decimal_sql("soil_ph")} - middle)::DOUBLE AS deviation, peer_readings
FROM compared WHERE abs({to_decimal_sql("soil_ph")} - middle) > 2"""

DEVICE_DEPLOYMENTS_SQL = """
WITH firsts AS (
    SELECT s.*, p.device_model AS listed_model, category
    FROM fact_sales s JOIN dim_product p USING (product_id)
    WHERE category <> 'Entry' AND customer_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date, order_id) = 1)
SELECT customer_id, row_number() OVER (ORDER BY date, order_id) AS deployment_no, order_id, date AS order_date,
       division_name, district_name, listed_model AS device_model, category = 'Top' AS has_nutrients
FROM firsts"""

DEPLOYMENT_COVERAGE_SQL = f"""
WITH due AS (
    SELECT customer_id, division_name, order_date,
           order_date + 7 * unnest(range(greatest(1, (DATE '2026-04-30' - order_date) // 7)))::INTEGER AS date
    FROM ({DEVICE_DEPLOYMENTS_SQL}) WHERE order_date <= DATE '2026-04-30'),
checked AS (
    SELECT *, EXISTS (SELECT 1 FROM fact_iot_readings r WHERE r.customer_id = due.customer_id
                      AND r.date BETWEEN due.date AND least(due.date + 6, DATE '2026-04-30')) AS met,
           EXISTS (SELECT 1 FROM fact_iot_readings r WHERE r.customer_id = due.customer_id
                   AND r.date BETWEEN order_date AND DATE '2026-04-30') AS heard
    FROM due WHERE {IN_CALENDAR_SQL})
SELECT {_BY_MONTH}, division_name, count(*) AS reports_due, count(*) FILTER (met) AS reports_met,
       100 * reports_met / reports_due AS coverage_pct, count(DISTINCT customer_id) AS deployments_due,
       count(DISTINCT customer_id) FILTER (NOT heard) AS never_reported
FROM checked GROUP BY 1, 2"""

READING_SCHEDULE_SQL = f"""
WITH readings AS (SELECT * FROM {DISTINCT_READINGS_SQL} WHERE device_id IS NOT NULL AND {IN_CALENDAR_SQL}),
weeks AS (
    SELECT device_id, start, unnest(range(greatest(1, (DATE '2026-04-30' - start) // 7)))::INTEGER AS week_no
    FROM (SELECT device_id, min(date) AS start FROM readings GROUP BY 1))
SELECT w.device_id, week_no, start + 7 * week_no AS due_date, count(reading_id) AS readings
FROM weeks w LEFT JOIN readings r ON r.device_id = w.device_id AND r.date - (start + 7 * week_no) BETWEEN 0 AND 6
GROUP BY 1, 2, 3"""

DEVICE_REPORTING_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT device_id, date FROM fact_iot_readings WHERE device_id IS NOT NULL AND {IN_CALENDAR_SQL})
SELECT a.device_id, a.date AS last_seen, b.date AS next_seen,
       (coalesce(b.date, DATE '2026-04-30') - a.date)::INTEGER AS gap_days
FROM days a ASOF LEFT JOIN days b ON a.device_id = b.device_id AND a.date < b.date WHERE gap_days > 7"""

BATTERY_DRAIN_RATES_SQL = f"""
WITH days AS (
    SELECT device_id, date, {to_decimal_sql("battery_pct")} AS charge FROM fact_iot_readings
    WHERE device_id IS NOT NULL AND {IN_CALENDAR_SQL} AND {nan_to_null_sql("battery_pct")} BETWEEN 5 AND 100
    QUALIFY row_number() OVER (PARTITION BY device_id, date ORDER BY reading_id DESC) = 1),
steps AS (SELECT *, charge - lag(charge) OVER (PARTITION BY device_id ORDER BY date) AS rise FROM days),
runs AS (SELECT *, count(*) FILTER (rise > 20) OVER (PARTITION BY device_id ORDER BY date) AS run FROM steps),
latest AS (SELECT * FROM runs QUALIFY run = max(run) OVER (PARTITION BY device_id))
SELECT device_id, min(date) AS run_start, count(*) AS run_readings, arg_max(charge, date)::DOUBLE AS last_battery_pct,
       (arg_min(charge, date) - arg_max(charge, date))::DOUBLE / (max(date) - min(date)) AS drain_per_day,
       CASE WHEN last_battery_pct <= 15 THEN 0 WHEN drain_per_day > 0 THEN (last_battery_pct - 15) / drain_per_day END
           AS days_to_low
FROM latest GROUP BY 1 HAVING count(*) >= 3"""

SUPPORT_SLA_SQL = f"""
SELECT category, {_SUPPORT_PERIOD} AS period, count(*) AS tickets,
       {rounded_mean_sql("resolution_time_hrs", 1)} AS avg_resolution_hrs,
       {rounded_ratio_sql("sum(csat_score)", "count(csat_score)", 2)} AS avg_csat
FROM fact_support_tickets GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2"""

RESOLUTION_BY_CATEGORY_SQL = f"""
SELECT category, avg({nan_to_null_sql("resolution_time_hrs")}) AS avg_resolution_hrs
FROM fact_support_tickets WHERE category IS NOT NULL GROUP BY 1 ORDER BY 2 NULLS LAST, 1"""

TICKET_LATEST_READING_SQL = f"""
WITH last_of_day AS (
    SELECT * FROM fact_iot_readings WHERE date >= DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id, date ORDER BY reading_id DESC) = 1)
SELECT ticket_id, reading_id, device_id, r.date AS reading_date, (t.date - r.date)::INTEGER AS age_days,
       {nan_to_null_sql("battery_pct")} AS battery_pct, alert_type
FROM fact_support_tickets t ASOF LEFT JOIN last_of_day r ON t.customer_id = r.customer_id AND t.date >= r.date"""

RECURRING_TICKETS_SQL = f"""
WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY customer_id, category ORDER BY date, ticket_id) AS gap
    FROM fact_support_tickets WHERE customer_id IS NOT NULL AND category IS NOT NULL),
chains AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_id, category ORDER BY date, ticket_id) AS chain_no
    FROM gaps)
SELECT first(ticket_id ORDER BY date, ticket_id) AS first_ticket_id, customer_id, category, min(date) AS first_date,
       max(date) AS last_date, count(*) AS tickets, sum({nan_to_null_sql("resolution_time_hrs")}) AS total_resolution_hrs,
       last(status ORDER BY date, ticket_id) AS last_status
FROM chains GROUP BY customer_id, category, chain_no HAVING count(*) >= 2"""

ONBOARDING_IMPACT_SQL = f"""
WITH buyers AS (
    SELECT customer_id, date AS bought, product_id, {_SUPPORT_PERIOD} AS period FROM fact_sales
    WHERE customer_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date, order_id) = 1)
SELECT period, p.category AS tier, count(DISTINCT b.customer_id) AS new_buyers, count(ticket_id) AS setup_tickets,
       count(DISTINCT t.customer_id) AS buyers_with_ticket, 100 * buyers_with_ticket / new_buyers AS ticket_rate_pct,
       avg({nan_to_null_sql("resolution_time_hrs")}) AS avg_resolution_hrs
FROM buyers b LEFT JOIN dim_product p USING (product_id)
LEFT JOIN fact_support_tickets t
    ON t.customer_id = b.customer_id AND t.category = 'Installation' AND t.date - bought BETWEEN 0 AND 30
WHERE bought BETWEEN DATE '2025-01-01' AND DATE '2026-03-31' GROUP BY 1, 2"""

_SALES_AND_TRAFFIC = """
    coalesce(revenue, 0) AS revenue_bdt, coalesce(orders, 0) AS orders, coalesce(sessions, 0) AS sessions,
    coalesce(conversions, 0) AS conversions,
    coalesce(100 * conversions / nullif(sessions, 0), 0) AS conversion_rate_pct"""
_LAST_SALES_MONTH = f"(SELECT max({YEAR_MONTH_SQL}) FROM fact_sales)"

MONTHLY_TREND_SQL = f"""
SELECT year_month, {_SALES_AND_TRAFFIC},
       (SELECT count(DISTINCT (division_name, device_id)) FROM fact_iot_readings
        WHERE {YEAR_MONTH_SQL} = s.year_month AND division_name IS NOT NULL AND device_id IS NOT NULL) AS active_devices,
       coalesce((SELECT avg(csat_score) FROM fact_support_tickets WHERE {YEAR_MONTH_SQL} = s.year_month), 0) AS avg_csat
FROM {_sales_by_sql(_BY_MONTH)} AS s LEFT JOIN {_traffic_by_sql(_BY_MONTH)} USING (year_month)
WHERE year_month IS NOT NULL ORDER BY year_month"""

DIVISION_SUMMARY_SQL = f"""
WITH fleet AS (
    SELECT division_name, max(active_devices) FILTER (year_month = {_LAST_SALES_MONTH}) AS devices,
           avg(alert_rate_pct) AS typical_rate
    FROM ({TELEMETRY_MONTHLY_SQL}) GROUP BY 1)
SELECT division_name, {_SALES_AND_TRAFFIC}, coalesce(devices, 0) AS devices_deployed,
       coalesce(typical_rate, 0) AS alert_rate_pct
FROM dim_division LEFT JOIN {_sales_by_sql("division_name")} USING (division_name)
LEFT JOIN {_traffic_by_sql("division_name")} USING (division_name) LEFT JOIN fleet USING (division_name)
ORDER BY division_name"""

PRODUCT_SUMMARY_SQL = f"""
SELECT device_model, coalesce(units, 0) AS units_sold, coalesce(revenue, 0) AS revenue_bdt
FROM dim_product LEFT JOIN {_sales_by_sql("device_model")} USING (device_model)"""

TICKET_SUMMARY_SQL = f"""
SELECT category, count(*) AS tickets, coalesce(avg({nan_to_null_sql("resolution_time_hrs")}), 0) AS avg_resolution_hrs,
       coalesce(avg(csat_score), 0) AS avg_csat
FROM fact_support_tickets WHERE category IS NOT NULL GROUP BY 1 ORDER BY 1"""

CHANNEL_SUMMARY_SQL = f"""
SELECT *, coalesce(100 * conversions / nullif(sessions, 0), 0) AS conversion_rate_pct
FROM {_traffic_by_sql("channel", "channel IS NOT NULL")} ORDER BY channel"""

_CHOSEN = "(chosen_name IS NULL OR division_name = chosen_name)"

KPI_CARDS_SQL = f"""
SELECT selection,
       coalesce((SELECT sum(total_amount_bdt) FROM fact_sales WHERE {_CHOSEN}), 0)::DECIMAL(28, 2) AS revenue_bdt,
       coalesce((SELECT sum(quantity) FROM fact_sales WHERE {_CHOSEN}), 0)::BIGINT AS units_sold,
       (SELECT 100 * coalesce(sum(conversions), 0) / nullif(sum(sessions), 0) FROM fact_web_traffic WHERE {_CHOSEN})
           AS conversion_rate_pct,
       coalesce((SELECT sum(sessions) FROM fact_web_traffic WHERE {_CHOSEN}), 0)::BIGINT AS total_sessions,
       (SELECT count(DISTINCT (division_name, device_id)) FROM fact_iot_readings
        WHERE {_CHOSEN} AND {YEAR_MONTH_SQL} = {_LAST_SALES_MONTH} AND division_name IS NOT NULL AND device_id IS NOT NULL)
           AS active_devices,
       (SELECT avg(csat_score) FROM fact_support_tickets WHERE {_CHOSEN}) AS avg_csat
FROM {DIVISION_SELECTIONS_SQL}"""
