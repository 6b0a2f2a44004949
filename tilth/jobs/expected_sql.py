"""DuckDB reference queries that define the expected results of the batch jobs in tests."""

from tilth.cleaning.expected_sql import (
    CLEAN_CUSTOMERS_EXPORT_SQL,
    CLEAN_SALES_EXPORT_SQL,
    CLEAN_TRAFFIC_EXPORT_SQL,
    CUSTOMER_DIMENSION_BUILD_SQL,
    DISTINCT_TRAFFIC_SQL,
    parse_number_sql,
    parse_bigint_sql,
)
from tilth.functions.expected_sql import YEAR_MONTH_SQL, nan_to_null_sql, union_all
from tilth.model.schemas import STAR_SCHEMAS, STRING
from tilth.plans import expected_sql as plans

STAR_RELATIONS = {
    **{name: name for name in STAR_SCHEMAS},
    "dim_date": f"({plans.CALENDAR_DIMENSION_SQL})",
}


def _table_inventory_sql(table: str) -> str:
    length_exprs = [
        f"coalesce(sum(length({field.name})), 0)"
        for field in STAR_SCHEMAS[table]
        if field.dataType == STRING
    ]
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, {len(STAR_SCHEMAS[table])} AS column_count,
               ({" + ".join(length_exprs)})::BIGINT AS text_chars
        FROM {STAR_RELATIONS[table]}"""


STAR_INVENTORY_SQL = union_all([_table_inventory_sql(table) for table in STAR_SCHEMAS])


def _count_rows_sql(relation: str, condition: str = "true") -> str:
    return f"(SELECT count(*) FROM {relation} WHERE {condition})"


def _quality_metric_queries(
    export: str, cleaned_relation: str, repaired_columns: list[str], **defects: str
) -> list[str]:
    metrics = {
        "rows_before": _count_rows_sql(export),
        "rows_after": _count_rows_sql(cleaned_relation),
        "values_still_missing": " + ".join(
            _count_rows_sql(cleaned_relation, f"{name} IS NULL")
            for name in repaired_columns
        ),
        **defects,
    }
    return [
        f"SELECT '{export}' AS dataset, '{name}' AS metric, {expr} AS metric_value"
        for name, expr in metrics.items()
    ]


_IMPUTED_COLUMNS = ["bounce_rate_pct", "avg_session_duration_sec"]
_QUALITY_METRIC_QUERIES = [
    *_quality_metric_queries(
        "web_traffic_export",
        "traffic",
        ["conversions", *_IMPUTED_COLUMNS],
        duplicate_rows_removed=f"{_count_rows_sql('web_traffic_export')} - {_count_rows_sql('kept')}",
        non_numeric_conversions_fixed=_count_rows_sql(
            "kept",
            f"conversions IS NOT NULL AND {parse_bigint_sql('conversions')} IS NULL",
        ),
        **{
            f"missing_{name}_imputed_by_division_median": _count_rows_sql(
                "kept", f"{parse_number_sql(name)} IS NULL"
            )
            for name in _IMPUTED_COLUMNS
        },
    ),
    *_quality_metric_queries(
        "sales_export",
        "sales",
        ["date", "quantity"],
        mixed_date_formats_standardized=_count_rows_sql(
            "sales_export", "date LIKE '%/%'"
        ),
        invalid_negative_quantity_fixed=_count_rows_sql(
            "sales_export", f"{parse_bigint_sql('quantity')} < 0"
        ),
    ),
    *_quality_metric_queries(
        "customers_export",
        "customers",
        ["division_name"],
        missing_division_imputed_via_district_lookup=_count_rows_sql(
            "customers_export", "division_name IS NULL"
        ),
    ),
]

QUALITY_REPORT_SQL = f"""
WITH kept AS ({DISTINCT_TRAFFIC_SQL}), traffic AS ({CLEAN_TRAFFIC_EXPORT_SQL}), sales AS ({CLEAN_SALES_EXPORT_SQL}),
customers AS ({CLEAN_CUSTOMERS_EXPORT_SQL})
{union_all(_QUALITY_METRIC_QUERIES)}"""

# The query and column count of each standard analysis, in script order.
_ANALYSES = {
    "monthly_revenue_growth": (plans.MONTHLY_REVENUE_GROWTH_SQL, 4),
    "regional_sales": (plans.REGIONAL_SALES_SQL, 6),
    "product_mix": (plans.PRODUCT_MIX_SQL, 4),
    "top_districts": (plans.TOP_DISTRICTS_SQL, 4),
    "segment_value": (plans.SEGMENT_VALUE_SQL, 5),
    "device_health": (plans.DEVICE_HEALTH_SQL, 6),
    "support_sla": (plans.SUPPORT_SLA_SQL, 5),
    "signup_cohorts": (plans.SIGNUP_COHORTS_SQL, 3),
    "acquisition_efficiency": (plans.ACQUISITION_EFFICIENCY_SQL, 4),
}

ANALYSIS_SIZES_SQL = union_all(
    [
        f"""SELECT {position} AS statement_no, '{name}' AS analysis, count(*) AS result_rows, {column_count} AS result_columns
            FROM ({statement})"""
        for position, (name, (statement, column_count)) in enumerate(
            _ANALYSES.items(), 1
        )
    ]
)

MART_SIZES_SQL = f"""
SELECT mart, year_month, count(*) AS row_count FROM (
    SELECT 'data_sales' AS mart, {YEAR_MONTH_SQL} AS year_month FROM fact_sales
    UNION ALL SELECT 'data_traffic', {YEAR_MONTH_SQL} FROM fact_web_traffic
    UNION ALL SELECT 'data_tickets', {YEAR_MONTH_SQL} FROM fact_support_tickets
    UNION ALL SELECT 'data_iot_monthly', year_month FROM ({plans.TELEMETRY_MONTHLY_SQL})
    UNION ALL SELECT 'data_customers', NULL FROM dim_customer)
GROUP BY ALL"""


def _foreign_key_matches_sql(dimension: str, key: str, fact: str) -> str:
    return f"""
        SELECT '{dimension}' AS dimension_table, '{fact}' AS fact_table, count(*) AS fact_rows,
               count(d.{key}) AS matched_rows, count(*) FILTER (f.{key} IS NULL) AS null_key_rows,
               count(f.{key}) FILTER (d.{key} IS NULL) AS orphan_rows,
               count(DISTINCT f.{key}) FILTER (d.{key} IS NULL) AS orphan_keys,
               (SELECT count(*) FROM {STAR_RELATIONS[dimension]} AS d ANTI JOIN {fact} USING ({key})) AS unused_members
        FROM {fact} AS f LEFT JOIN {STAR_RELATIONS[dimension]} AS d ON d.{key} = f.{key}"""


_CUSTOMER_FACTS = ["fact_sales", "fact_iot_readings", "fact_support_tickets"]

LINK_MATCHES_SQL = union_all(
    [
        *[
            _foreign_key_matches_sql("dim_date", "date", fact)
            for fact in [*_CUSTOMER_FACTS, "fact_web_traffic"]
        ],
        *[
            _foreign_key_matches_sql("dim_division", "division_id", fact)
            for fact in [*_CUSTOMER_FACTS, "fact_web_traffic"]
        ],
        *[
            _foreign_key_matches_sql("dim_customer", "customer_id", fact)
            for fact in _CUSTOMER_FACTS
        ],
        _foreign_key_matches_sql("dim_product", "product_id", "fact_sales"),
    ]
)


def _upsert_sql(table: str, batch_sql: str, key: str, condition: str = "true") -> str:
    return f"""(
        WITH accepted AS (
            SELECT * FROM (SELECT DISTINCT * FROM ({batch_sql}))
            QUALIFY count(*) OVER (PARTITION BY {key}) = 1 AND {key} IS NOT NULL AND {condition})
        SELECT *, if({key} IN (SELECT {key} FROM {table}), 'replaced', 'inserted') AS merge_action FROM accepted
        UNION ALL SELECT *, 'kept' FROM {table} ANTI JOIN accepted USING ({key}))"""


MERGED_SALES_SQL = f"""
SELECT order_id, date, customer_id, quantity, total_amount_bdt, merge_action
FROM {_upsert_sql("fact_sales", CLEAN_SALES_EXPORT_SQL, "order_id", "date IS NOT NULL")}"""

MERGED_TRAFFIC_SQL = f"""
SELECT {YEAR_MONTH_SQL} AS year_month, count(*) FILTER (merge_action = 'kept') AS kept_rows,
       count(*) FILTER (merge_action = 'replaced') AS replaced_rows,
       count(*) FILTER (merge_action = 'inserted') AS inserted_rows,
       coalesce(sum(sessions), 0)::BIGINT AS sessions, coalesce(sum(conversions), 0)::BIGINT AS conversions
FROM {_upsert_sql("fact_web_traffic", CLEAN_TRAFFIC_EXPORT_SQL, "traffic_id", "date IS NOT NULL")} GROUP BY 1"""

_FARM_SIZE_SQL = f"{nan_to_null_sql('farm_size_acres')} AS farm_size_acres"
_CUSTOMER_UNCHANGED_SQL = " AND ".join(
    f"new.{name} IS NOT DISTINCT FROM old.{name}"
    for name in STAR_SCHEMAS["dim_customer"].names
)

MERGED_CUSTOMERS_SQL = f"""
SELECT new.* REPLACE (
    CASE WHEN old.customer_id IS NULL THEN 'inserted' WHEN {_CUSTOMER_UNCHANGED_SQL} THEN 'unchanged' ELSE 'updated' END
    AS merge_action)
FROM (SELECT * REPLACE ({_FARM_SIZE_SQL}) FROM {_upsert_sql("dim_customer", CUSTOMER_DIMENSION_BUILD_SQL, "customer_id")}) AS new
LEFT JOIN (SELECT * REPLACE ({_FARM_SIZE_SQL}) FROM dim_customer) AS old ON old.customer_id = new.customer_id"""


def _report_metric_queries(
    side: str, sales: str, traffic: str, customers: str
) -> list[str]:
    metrics = {
        "revenue_bdt": ("total_amount_bdt", sales),
        "orders": ("1", sales),
        "sessions": ("sessions", traffic),
        "conversions": ("conversions", traffic),
        "new_customers": ("1", f"(SELECT *, signup_date AS date FROM {customers})"),
    }
    return [
        f"""SELECT '{side}' AS side, '{metric}' AS metric, {YEAR_MONTH_SQL} AS year_month, division_name,
                   {expr}::DECIMAL(28, 2) AS value FROM {relation}"""
        for metric, (expr, relation) in metrics.items()
    ]


_REPORT_METRIC_QUERIES = [
    *_report_metric_queries("before", "fact_sales", "fact_web_traffic", "dim_customer"),
    *_report_metric_queries(
        "after", "merged_sales", "merged_traffic", "merged_customers"
    ),
]

MOVED_FIGURES_SQL = f"""
WITH merged_sales AS {_upsert_sql("fact_sales", CLEAN_SALES_EXPORT_SQL, "order_id", "date IS NOT NULL")},
merged_traffic AS {_upsert_sql("fact_web_traffic", CLEAN_TRAFFIC_EXPORT_SQL, "traffic_id", "date IS NOT NULL")},
merged_customers AS {_upsert_sql("dim_customer", CUSTOMER_DIMENSION_BUILD_SQL, "customer_id")}
SELECT metric, year_month, division_name,
       coalesce(sum(value) FILTER (side = 'before'), 0)::DECIMAL(28, 2) AS value_before,
       coalesce(sum(value) FILTER (side = 'after'), 0)::DECIMAL(28, 2) AS value_after
FROM ({union_all(_REPORT_METRIC_QUERIES)}) GROUP BY 1, 2, 3"""
