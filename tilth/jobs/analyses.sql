-- The ten standard analyses in Spark SQL, for analysts to read, run and extend. Each returns the same rows as the
-- function of its name in tilth.plans.
--
-- A quotient is written (1000 * a DIV b) * 0.001. That cuts it after three places instead of rounding it there, so
-- the rounding that follows is decided on its exact value.

-- name: launch_impact
WITH daily AS (
    SELECT date, sum(sessions) AS sessions, sum(conversions) AS conversions FROM fact_web_traffic GROUP BY date
),
periods AS (
    SELECT period_flag, count(*) AS days, sum(sessions) AS sessions, sum(conversions) AS conversions
    FROM daily JOIN dim_date USING (date)
    GROUP BY period_flag
)
SELECT period_flag,
       days AS days_in_period,
       sessions AS total_sessions,
       double(round((1000 * sessions DIV days) * 0.001, 1)) AS avg_daily_sessions,
       conversions AS total_conversions,
       double(round((1000 * 100 * conversions DIV nullif(sessions, 0)) * 0.001, 2)) AS conversion_rate_pct
FROM periods;

-- name: monthly_revenue_growth
WITH months AS (
    SELECT trunc(date, 'month') AS month, sum(total_amount_bdt) AS revenue, count(*) AS orders
    FROM fact_sales
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(if(month IS NULL, NULL, revenue)) OVER (ORDER BY month) AS previous FROM months
)
SELECT date_format(month, 'yyyy-MM') AS year_month,
       revenue AS revenue_bdt,
       orders,
       double(round((1000 * 100.0 * (revenue - previous) DIV nullif(previous, 0)) * 0.001, 1)) AS mom_growth_pct
FROM compared
ORDER BY month NULLS FIRST;

-- name: regional_sales
WITH divisions AS (
    SELECT division_name, count(*) AS orders, count(total_amount_bdt) AS billed, sum(quantity) AS units,
           sum(total_amount_bdt) AS revenue, sum(sum(total_amount_bdt)) OVER () AS market
    FROM fact_sales
    GROUP BY division_name
)
SELECT division_name,
       orders AS total_orders,
       units AS units_sold,
       revenue AS total_revenue_bdt,
       bigint(round((1000 * revenue DIV nullif(billed, 0)) * 0.001)) AS avg_order_value_bdt,
       double(round((1000 * 100.0 * revenue DIV nullif(market, 0)) * 0.001, 1)) AS pct_of_total_revenue
FROM divisions
ORDER BY revenue DESC NULLS LAST;

-- name: product_mix
WITH models AS (
    SELECT device_model, sum(quantity) AS units, sum(total_amount_bdt) AS revenue,
           sum(sum(total_amount_bdt)) OVER () AS market
    FROM fact_sales
    GROUP BY device_model
)
SELECT device_model,
       units AS units_sold,
       revenue AS revenue_bdt,
       double(round((1000 * 100.0 * revenue DIV nullif(market, 0)) * 0.001, 1)) AS pct_of_revenue
FROM models
ORDER BY revenue DESC NULLS LAST;

-- name: top_districts
SELECT district_name, division_name, count(*) AS total_orders, sum(total_amount_bdt) AS total_revenue_bdt
FROM fact_sales
GROUP BY ALL
ORDER BY total_revenue_bdt DESC NULLS LAST, district_name NULLS LAST, division_name NULLS LAST
LIMIT 10;

-- name: segment_value
WITH spending AS (
    SELECT customer_id, count(*) AS orders, sum(total_amount_bdt) AS revenue FROM fact_sales GROUP BY customer_id
)
SELECT customer_segment,
       count(*) AS customers,
       coalesce(sum(spending.orders), 0) AS orders,
       bigint(round(sum(revenue))) AS total_revenue_bdt,
       bigint(round((1000 * sum(revenue) DIV count(*)) * 0.001)) AS revenue_per_customer_bdt
FROM dim_customer LEFT JOIN spending USING (customer_id)
GROUP BY ALL
ORDER BY revenue_per_customer_bdt DESC NULLS LAST;

-- name: device_health
SELECT division_name,
       count(*) AS total_readings,
       count_if(alert_flag) AS alert_readings,
       double(round((1000 * 100 * alert_readings DIV total_readings) * 0.001, 2)) AS alert_rate_pct,
       double(round(avg(nanvl(soil_moisture_pct, NULL)::DECIMAL(24, 12)), 1)) AS avg_soil_moisture_pct,
       double(round(avg(nanvl(soil_ph, NULL)::DECIMAL(24, 12)), 2)) AS avg_soil_ph
FROM fact_iot_readings
GROUP BY division_name
ORDER BY alert_rate_pct DESC;

-- name: support_sla
WITH dated AS (
    SELECT *, date >= (SELECT min(date) FROM dim_date WHERE period_flag = 'Post-UX Overhaul') AS is_post
    FROM fact_support_tickets
)
SELECT category,
       if(is_post, 'Post-Process Fix', 'Pre-Process Fix') AS period,
       count(*) AS tickets,
       double(round(avg(nanvl(resolution_time_hrs, NULL)::DECIMAL(24, 12)), 1)) AS avg_resolution_hrs,
       double(round((1000 * sum(csat_score) DIV nullif(count(csat_score), 0)) * 0.001, 2)) AS avg_csat
FROM dated
GROUP BY ALL
ORDER BY category NULLS FIRST, period;

-- name: signup_cohorts
WITH members AS (
    SELECT customer_id, trunc(signup_date, 'month') AS month FROM dim_customer
),
spending AS (
    SELECT customer_id, trunc(date, 'month') AS month, sum(total_amount_bdt) AS revenue FROM fact_sales GROUP BY ALL
)
SELECT date_format(month, 'yyyy-MM') AS signup_month,
       count(*) AS new_customers,
       coalesce(bigint(round(sum(revenue))), 0) AS revenue_from_orders_same_month
FROM members LEFT JOIN spending USING (customer_id, month)
GROUP BY month
ORDER BY signup_month NULLS FIRST;

-- name: acquisition_efficiency
WITH spending AS (
    SELECT customer_id, sum(total_amount_bdt) AS revenue FROM fact_sales GROUP BY customer_id
)
SELECT acquisition_channel,
       count(*) AS customers,
       bigint(round(sum(revenue))) AS total_revenue_bdt,
       bigint(round((1000 * sum(revenue) DIV count(*)) * 0.001)) AS revenue_per_customer_bdt
FROM dim_customer LEFT JOIN spending USING (customer_id)
GROUP BY ALL
ORDER BY revenue_per_customer_bdt DESC NULLS LAST;
