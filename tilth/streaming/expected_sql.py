"""DuckDB reference queries that give the tests each stream's expected output once all input is processed."""

from tilth.functions.expected_sql import (
    ALERT_RULE_SQL,
    DISTINCT_READINGS_SQL,
    IN_CALENDAR_SQL,
    nan_to_null_sql,
)

READING_OUTCOMES_SQL = f"""
SELECT reading_id, device_id, date,
       CASE WHEN device_id IS NULL THEN 'no_device' WHEN NOT {IN_CALENDAR_SQL} THEN 'bad_date'
            WHEN (customer_id IN (SELECT customer_id FROM dim_customer)) IS NOT TRUE THEN 'unknown_customer'
            WHEN (division_id IN (SELECT division_id FROM dim_division)) IS NOT TRUE THEN 'unknown_division'
            ELSE 'accepted' END AS outcome
FROM {DISTINCT_READINGS_SQL}"""

WEEKLY_ALERTS_SQL = f"""
SELECT date - (isodow(date) - 1)::INTEGER AS week_start, division_id, count(*) AS readings,
       count(*) FILTER (kind = 'Low Battery') AS low_battery,
       count(*) FILTER (kind = 'Soil pH Out of Range') AS ph_out_of_range,
       count(*) FILTER (kind = 'Moisture Stress') AS moisture_stress
FROM (SELECT *, {ALERT_RULE_SQL} AS kind FROM {DISTINCT_READINGS_SQL}) GROUP BY 1, 2"""

DEVICE_STATUS_SQL = f"""
SELECT device_id, min(date) AS first_date, max(date) AS last_date,
       last(reading_id ORDER BY date, reading_id) AS last_reading_id,
       last(customer_id ORDER BY date, reading_id) AS customer_id,
       last(division_id ORDER BY date, reading_id) AS division_id,
       last(alert_type ORDER BY date, reading_id) AS alert_type,
       last(battery_pct ORDER BY date, reading_id) FILTER ({nan_to_null_sql("battery_pct")} IS NOT NULL) AS battery_pct
FROM fact_iot_readings WHERE device_id IS NOT NULL AND {IN_CALENDAR_SQL} GROUP BY 1"""

ALERT_EPISODES_SQL = f"""
WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY device_id, alert_type ORDER BY date) AS gap
    FROM {DISTINCT_READINGS_SQL} WHERE alert_flag AND device_id IS NOT NULL AND alert_type IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY device_id, alert_type ORDER BY date) AS episode FROM gaps)
SELECT device_id, alert_type, min(date) AS start_date, max(date) AS end_date, count(*) AS alert_readings
FROM numbered GROUP BY device_id, alert_type, episode"""

SALES_CARDS_SQL = """
SELECT date, customer_segment, category AS tier, count(*) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(total_amount_bdt), 0)::DECIMAL(28, 2) AS revenue_bdt
FROM fact_sales LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_product USING (product_id)
WHERE date IS NOT NULL GROUP BY 1, 2, 3"""

TICKETS_AFTER_ALERTS_SQL = """
SELECT ticket_id, t.customer_id, t.date AS ticket_date, count(DISTINCT reading_id) AS alert_readings,
       max(r.date) AS last_alert_date
FROM fact_support_tickets t
JOIN fact_iot_readings r ON r.customer_id = t.customer_id AND r.alert_flag AND t.date - r.date BETWEEN 0 AND 7
GROUP BY 1, 2, 3"""
