"""DuckDB reference queries that define the expected cleaning, profiling and validation results for the tests."""

from tilth.functions.expected_sql import (
    ALERT_RULE_SQL,
    DISTINCT_READINGS_SQL,
    nan_to_null_sql,
    rounded_ratio_sql,
    union_all,
)
from tilth.model.rules import NUTRIENTS, SENSOR_RANGES, TRAFFIC_CHANNELS
from tilth.model.schemas import EXPORT_SCHEMAS, STAR_SCHEMAS, STRING

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_sql(column: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from a string column."""
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _title_case_sql(expr: str) -> str:
    return f"array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower({expr}), ' ')], ' ')"


def _cast_if_matches_sql(column: str, pattern: str, data_type: str) -> str:
    stripped = strip_sql(column)
    return f"CASE WHEN regexp_full_match({stripped}, '{pattern}') THEN try_cast({stripped} AS {data_type}) END"


def parse_bigint_sql(column: str) -> str:
    """Return SQL that parses a string column as a bigint, yielding NULL for invalid values."""
    return _cast_if_matches_sql(column, r"[+-]?[0-9]+(\.0+)?", "BIGINT")


def parse_number_sql(column: str, data_type: str = "DOUBLE") -> str:
    """Return SQL that parses a string column as a double or decimal, yielding NULL for invalid values."""
    return _cast_if_matches_sql(column, r"[+-]?[0-9]+(\.[0-9]+)?", data_type)


def _valid_date_sql(date_expr: str) -> str:
    return f"CASE WHEN {date_expr} >= DATE '0001-01-01' THEN {date_expr} END"


def _parse_date_sql(column: str) -> str:
    return _valid_date_sql(
        _cast_if_matches_sql(column, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
    )


def _impute_median_sql(column: str) -> str:
    median = f"median({parse_number_sql(column)}) OVER (PARTITION BY division_name)"
    return f"coalesce({parse_number_sql(column)}, CASE WHEN division_name IS NOT NULL THEN {median} END) AS {column}"


DISTINCT_TRAFFIC_SQL = f"""
SELECT DISTINCT raw.* REPLACE (coalesce(spelling, {_title_case_sql(strip_sql("channel"))}) AS channel)
FROM web_traffic_export raw
LEFT JOIN (SELECT unnest({list(TRAFFIC_CHANNELS)}) AS spelling) ON lower(spelling) = lower({strip_sql("channel")})"""

_SESSIONS_TIMES_RATE = f"{parse_bigint_sql('kept.sessions')} * {parse_number_sql('kept.conversion_rate_pct', 'DECIMAL(18, 6)')}"

CLEAN_TRAFFIC_EXPORT_SQL = f"""
SELECT {parse_bigint_sql("traffic_id")} AS traffic_id, {_parse_date_sql("date")} AS date, division_id, division_name, channel,
       device_category, {parse_bigint_sql("sessions")} AS sessions, {parse_bigint_sql("new_users")} AS new_users,
       {parse_bigint_sql("total_users")} AS total_users, {_impute_median_sql("bounce_rate_pct")},
       {_impute_median_sql("avg_session_duration_sec")},
       coalesce({parse_bigint_sql("conversions")}, {rounded_ratio_sql(_SESSIONS_TIMES_RATE, "100", 0, half_even=True)}::BIGINT)
           AS conversions,
       {parse_number_sql("conversion_rate_pct")} AS conversion_rate_pct
FROM ({DISTINCT_TRAFFIC_SQL}) AS kept"""

_YEAR_FIRST_DATE_SQL = (
    rf"regexp_extract({strip_sql('date')}, '^(\d{{4}}-\d\d?-\d\d?)($|[ T])', 1)"
)
_DAY_FIRST_DATE_SQL = rf"regexp_extract({strip_sql('date')}, '^\d\d?/\d\d?/\d{{4}}$')"
_ORDER_DATE_SQL = f"coalesce(try_strptime({_YEAR_FIRST_DATE_SQL}, '%Y-%m-%d'), try_strptime({_DAY_FIRST_DATE_SQL}, '%d/%m/%Y'))::DATE"

CLEAN_SALES_EXPORT_SQL = f"""
WITH typed AS (
    SELECT * REPLACE (
        {_valid_date_sql(_ORDER_DATE_SQL)} AS date, {parse_bigint_sql("quantity")}::DOUBLE AS quantity,
        {parse_bigint_sql("unit_price_bdt")} AS unit_price_bdt, {parse_bigint_sql("discount_pct")} AS discount_pct,
        {parse_number_sql("total_amount_bdt", "DECIMAL(18, 2)")} AS total_amount_bdt)
    FROM sales_export)
SELECT * REPLACE (if(quantity >= 0, quantity, (SELECT median(quantity) FROM typed WHERE quantity >= 0)) AS quantity)
FROM typed"""

CLEAN_CUSTOMERS_EXPORT_SQL = f"""
WITH respelled AS (
    SELECT * REPLACE (coalesce(
        (SELECT min(d.district_name) FROM dim_district d
         WHERE lower(d.district_name) = lower({strip_sql("raw.district_name")})),
        {_title_case_sql(strip_sql("district_name"))}) AS district_name)
    FROM customers_export raw)
SELECT * REPLACE (
    coalesce(division_name, (SELECT CASE WHEN count(*) = 1 THEN min(d.division_name) END FROM dim_district d
                             WHERE d.district_name = respelled.district_name)) AS division_name,
    {parse_number_sql("farm_size_acres")} AS farm_size_acres, {_parse_date_sql("signup_date")} AS signup_date)
FROM respelled"""

CUSTOMER_DIMENSION_BUILD_SQL = f"""
SELECT customer_id, division_name, district_name, farm_size_acres,
       CASE WHEN farm_size_acres < 2 THEN 'Smallholder (<2 acre)' WHEN farm_size_acres > 5 THEN 'Large (>5 acre)'
            WHEN farm_size_acres BETWEEN 2 AND 5 THEN 'Medium (2-5 acre)' END AS customer_segment,
       crop_type, signup_date, acquisition_channel, district_id, dim_division.division_id
FROM ({CLEAN_CUSTOMERS_EXPORT_SQL}) LEFT JOIN dim_district USING (district_name, division_name)
LEFT JOIN dim_division USING (division_name)"""


def _cell_type_counts_sql(export: str, column: str) -> str:
    classified_sql = rf"""
        SELECT CASE WHEN cell IS NULL OR cell IN ('', 'N/A', 'n/a', 'NaN') THEN 'missing'
                    WHEN regexp_full_match(cell, '-?\d{{1,18}}') THEN 'whole'
                    WHEN regexp_full_match(cell, '-?\d+(\.\d+)?') THEN 'decimal'
                    WHEN length(cell) = 10 AND {_parse_date_sql("cell")} IS NOT NULL THEN 'date' ELSE 'text' END AS kind
        FROM (SELECT trim({column}, ' ') AS cell FROM {export})"""
    cell_types = ("missing", "whole", "decimal", "date", "text")
    count_exprs = ", ".join(
        f"count(*) FILTER (kind = '{cell_type}') AS {cell_type}_cells"
        for cell_type in cell_types
    )
    return f"SELECT '{export}' AS dataset, '{column}' AS column_name, {count_exprs} FROM ({classified_sql})"


EXPORT_TYPE_INFERENCE_SQL = f"""
SELECT *, CASE WHEN text_cells > 0 OR (date_cells > 0 AND whole_cells + decimal_cells > 0) THEN 'string'
               WHEN date_cells > 0 THEN 'date' WHEN decimal_cells > 0 THEN 'double' WHEN whole_cells > 0 THEN 'bigint'
               ELSE 'string' END AS inferred_type
FROM ({union_all([_cell_type_counts_sql(export, name) for export, schema in EXPORT_SCHEMAS.items() for name in schema.names])})"""

COLUMN_LENGTH_PROFILE_SQL = union_all(
    [
        f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count({field.name}) AS filled_rows,
                   quantile_cont(length({field.name}), 0.9) AS p90_length,
                   max(length({field.name}))::INTEGER AS max_length
            FROM {table}"""
        for table in (
            "dim_customer",
            "fact_sales",
            "fact_web_traffic",
            "fact_support_tickets",
        )
        for field in STAR_SCHEMAS[table]
        if field.dataType == STRING
    ]
)

SENSOR_RANGE_VALIDATION_SQL = union_all(
    [
        f"""SELECT DISTINCT reading_id, '{sensor}' AS sensor, device_id, {sensor} AS raw_value,
                   if({sensor} < {low}, {low}, {high})::DOUBLE AS bounded_value
            FROM fact_iot_readings WHERE {nan_to_null_sql(sensor)} NOT BETWEEN {low} AND {high}"""
        for sensor, (low, high) in SENSOR_RANGES.items()
    ]
)

ALERT_RECLASSIFICATION_SQL = f"""
SELECT reading_id, device_id, alert_type AS stored_type, alert_flag AS stored_flag, {ALERT_RULE_SQL} AS new_type,
       new_type <> 'None' AS new_flag
FROM {DISTINCT_READINGS_SQL} WHERE alert_type IS DISTINCT FROM new_type OR alert_flag IS DISTINCT FROM new_flag"""

NUTRIENT_MASKING_SQL = f"""
WITH flagged AS (
    SELECT *, coalesce(device_model IN (SELECT device_model FROM dim_product WHERE category = 'Top'), false) AS capable
    FROM {DISTINCT_READINGS_SQL})
SELECT reading_id, {", ".join(f"if(capable, {nan_to_null_sql(name)}, NULL) AS {name}" for name in NUTRIENTS)},
       NOT capable AND coalesce({", ".join(nan_to_null_sql(f"flagged.{name}") for name in NUTRIENTS)}) IS NOT NULL AS was_masked
FROM flagged"""

ORDER_AMOUNT_AUDIT_SQL = """
SELECT order_id, total_amount_bdt AS billed_bdt,
       ((quantity::HUGEINT * unit_price_bdt * (100 - discount_pct))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
           AS expected_bdt,
       (billed_bdt - expected_bdt)::DECIMAL(28, 2) AS difference_bdt,
       CASE WHEN expected_bdt IS NULL THEN 'not_computable' WHEN billed_bdt IS NULL THEN 'not_billed'
            WHEN difference_bdt > 0 THEN 'overbilled' ELSE 'underbilled' END AS finding
FROM fact_sales WHERE difference_bdt IS DISTINCT FROM 0"""

# Each entry is (defect, export, source table, affected rows per thousand).
_DEFECT_RATES = [
    ("lower", "web_traffic_export", "fact_web_traffic", 150),
    ("pad", "web_traffic_export", "fact_web_traffic", 100),
    ("no_bounce", "web_traffic_export", "fact_web_traffic", 40),
    ("no_duration", "web_traffic_export", "fact_web_traffic", 30),
    ("placeholder", "web_traffic_export", "fact_web_traffic", 10),
    ("duplicate", "web_traffic_export", "fact_web_traffic", 10),
    ("day_first", "sales_export", "fact_sales", 200),
    ("negative", "sales_export", "fact_sales", 5),
    ("no_division", "customers_export", "dim_customer", 30),
    ("upper", "customers_export", "dim_customer", 80),
]

DEFECT_COUNTS_SQL = union_all(
    [
        f"""SELECT '{export}' AS dataset, '{defect}' AS defect, count(*) * {rate} // 1000 AS rows_hit
            FROM {table} HAVING rows_hit > 0"""
        for defect, export, table, rate in _DEFECT_RATES
    ]
)
