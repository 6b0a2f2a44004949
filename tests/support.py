"""Test helpers for building small tables and comparing results."""

import math
import os
import time
from datetime import date
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tests.datasets import STORED_TABLES
from tilth.model.schemas import SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def day(text: str) -> date:
    return date.fromisoformat(text)


def _rows_to_arrow(schema: StructType, rows: list[dict]) -> pa.Table:
    converters = {
        DateType: lambda value: day(str(value)),
        DecimalType: lambda value: Decimal(str(value)),
    }

    def convert_field(row, field):
        value = row.get(field.name)
        return (
            value
            if value is None
            else converters.get(type(field.dataType), lambda x: x)(value)
        )

    assert all(set(row) <= set(schema.names) for row in rows)
    typed_rows = [
        {field.name: convert_field(row, field) for field in schema} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(spark, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows. Dates may be given as ISO strings."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _rows_to_arrow(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def make_arrow_table(name: str, columns: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table with the named table's schema. Columns not listed in ``columns`` are null."""
    return _rows_to_arrow(
        SCHEMAS[name], [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def make_source_tables(
    spark, **table_data: tuple[str, list[tuple]]
) -> dict[str, DataFrame]:
    """Create source DataFrames from a ``(columns, rows)`` pair per table. Unspecified tables are empty."""

    class Tables(dict):
        def __missing__(self, name):
            return spark.createDataFrame(make_arrow_table(name, "", []), SCHEMAS[name])

    return Tables(
        {
            name: spark.createDataFrame(
                make_arrow_table(name, *table_data[name]), SCHEMAS[name]
            )
            for name in table_data
        }
    )


def load(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def backdate_file(path, days: int) -> None:
    """Set a file's access and modification times to ``days`` days ago."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


def get_bytes_read(spark) -> int:
    """Return the total number of bytes the local Spark session has read from files."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order. Floats use a tolerance because summation order affects rounding."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its ``(name, type)`` columns and rows."""
    with duckdb.connect() as connection:
        for name in STORED_TABLES:
            if name in sql:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        result = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, sorted_by: tuple[str, ...] = ()
) -> None:
    """Assert that ``actual`` matches the query's schema and rows, and its order on the ``sorted_by`` columns."""
    columns, expected = run_sql(data_dir, sql)
    assert actual.dtypes == columns, f"found {actual.dtypes}, expected {columns}"
    actual_rows = actual.collect()
    assert_rows_equal(actual_rows, expected)
    for position in map(actual.columns.index, sorted_by):
        assert all(
            _values_match(left[position], right[position])
            for left, right in zip(actual_rows, expected)
        ), "wrong order"
