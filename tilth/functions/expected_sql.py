"""DuckDB SQL fragments shared by the ``expected_sql`` modules.

Those modules are reference implementations of each result, written for clarity rather than scale. The tests run them
in DuckDB and compare the output with Spark's. They are not used by any job.
"""

IN_CALENDAR_SQL = "date BETWEEN DATE '2025-01-01' AND DATE '2026-04-30'"
IS_POST_CUTOVER_SQL = "date >= DATE '2025-12-01'"
YEAR_MONTH_SQL = "strftime(date, '%Y-%m')"

CALENDAR_DAYS_SQL = (
    "(SELECT DATE '2025-01-01' + n::INTEGER AS date FROM range(485) AS numbers(n))"
)
CALENDAR_MONTHS_SQL = (
    f"(SELECT DISTINCT {YEAR_MONTH_SQL} AS year_month FROM {CALENDAR_DAYS_SQL})"
)
DISTINCT_READINGS_SQL = "(SELECT DISTINCT * FROM fact_iot_readings)"

# Options for the division slicer. The unfiltered 'All' option has a null ID and name.
DIVISION_SELECTIONS_SQL = """(
    SELECT division_name AS selection, division_id AS chosen_id, division_name AS chosen_name FROM dim_division
    UNION ALL SELECT 'All', NULL, NULL)"""


def nan_to_null_sql(column: str) -> str:
    """Convert NaN to null. Avoids ``isnan``, which DuckDB may evaluate from Parquet statistics that exclude NaN."""
    return f"(CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END)"


def to_decimal_sql(column: str) -> str:
    """Cast a double to its displayed decimal value, treating NaN as null."""
    return f"CAST({nan_to_null_sql(column)} AS DECIMAL(18, 6))"


def rounded_ratio_sql(
    numerator: str, denominator: str, places: int, *, half_even: bool = False
) -> str:
    """Build SQL for an exact quotient, rounded using integer arithmetic."""
    dividend = f"(CAST(CAST({numerator} AS DECIMAL(28, 6)) * 1000000 AS HUGEINT) * {10**places})"
    divisor = (
        f"nullif(CAST(CAST({denominator} AS DECIMAL(28, 6)) * 1000000 AS HUGEINT), 0)"
    )
    quotient = f"(abs({dividend}) // abs({divisor}))"
    twice_remainder = f"2 * (abs({dividend}) % abs({divisor}))"
    tie_increment = f"{quotient} % 2" if half_even else "1"
    increment = f"CASE WHEN {twice_remainder} > abs({divisor}) THEN 1 WHEN {twice_remainder} = abs({divisor}) THEN {tie_increment} ELSE 0 END"
    return f"(CAST(sign({dividend}) * sign({divisor}) * ({quotient} + {increment}) AS DOUBLE) / {10**places})"


def rounded_mean_sql(column: str, places: int, *, half_even: bool = False) -> str:
    """Build SQL for the mean of a double column, computed on its decimal values and rounded exactly."""
    return rounded_ratio_sql(
        f"sum({to_decimal_sql(column)})",
        f"count({to_decimal_sql(column)})",
        places,
        half_even=half_even,
    )


def union_all(queries: list[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


ALERT_RULE_SQL = f"""CASE
    WHEN {nan_to_null_sql("battery_pct")} < 15 THEN 'Low Battery'
    WHEN {nan_to_null_sql("soil_ph")} NOT BETWEEN 5.2 AND 7.8 THEN 'Soil pH Out of Range'
    WHEN {nan_to_null_sql("soil_moisture_pct")} NOT BETWEEN 15 AND 85 THEN 'Moisture Stress'
    ELSE 'None' END"""
