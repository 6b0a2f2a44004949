"""Data profiling: table sizes, null counts, string lengths, whitespace padding and type inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import first_match
from tilth.functions.numeric import zero_if_null
from tilth.functions.parsing import ISO_DATE_PATTERN
from tilth.model.schemas import EXPORT_SCHEMAS
from tilth.operators.rows import (
    union_by_name,
    union_with_labels,
    summarise_columns,
    string_columns,
)
from tilth.sources.tables import Source, read_star_tables, read_table

# Strings that the exports use to represent a missing value.
NULL_PLACEHOLDERS = ("", "N/A", "n/a", "NaN")
CELL_TYPES = ("missing", "whole", "decimal", "date", "text")
REPORTING_TABLES = (
    "dim_customer",
    "fact_sales",
    "fact_web_traffic",
    "fact_support_tickets",
)


def build_table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns and string characters in each table, to verify that a copy is complete."""

    def measure_table(df: DataFrame) -> DataFrame:
        char_count = sum(
            (zero_if_null(F.sum(F.length(name))) for name in string_columns(df)),
            F.lit(0).cast("long"),
        )
        column_count = F.lit(len(df.columns)).alias("column_count")
        return df.agg(
            F.count("*").alias("row_count"),
            column_count,
            char_count.alias("text_chars"),
        )

    return union_with_labels(
        {name: measure_table(df) for name, df in tables.items()}, "table_name"
    )


def profile_nulls(tables: Mapping[str, DataFrame], extremes: bool = False) -> DataFrame:
    """Return each column's position, type, row count and null count, plus numeric min/max if ``extremes`` is set."""
    metrics = {
        "column_no": "{position}",
        "data_type": "typeof(min({cell}))",
        "row_count": "count(*)",
        "null_count": "count(*) - count({cell})",
    }
    if extremes:
        # Only a cast via string is valid for every type. It is slow, so apply it to the aggregate rather than per row.
        for name, agg_sql in {
            "min_number": "min({cell})",
            "max_number": "max({cell})",
        }.items():
            metrics[name] = (
                f"if(typeof({agg_sql}) IN ('bigint', 'double'), double(string({agg_sql})), NULL)"
            )
    profiles = {
        name: summarise_columns(df, df.columns, **metrics)
        for name, df in tables.items()
    }
    return union_with_labels(profiles, "table_name")


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, empty, placeholder and whitespace-padded values in each column of all-string tables."""
    metrics = {
        "row_count": "count(*)",
        "null_cells": "count(*) - count({cell})",
        "empty_cells": "count_if({cell} = '')",
        "placeholder_cells": "count_if({cell} = 'N/A')",
        "padded_cells": r"count_if({cell} RLIKE r'(?U)\A\s|\s\z')",
        "text_chars": "coalesce(sum(length({cell})), 0)",
    }
    profiles = {
        name: summarise_columns(df, df.columns, **metrics)
        for name, df in tables.items()
    }
    return union_with_labels(profiles, "dataset")


def _cell_type_index_sql(name: str) -> str:
    """Build SQL for the index in ``CELL_TYPES`` of the first type that matches the column's value."""
    trimmed = f"trim(`{name}`)"
    return rf"""CASE WHEN {trimmed} IS NULL OR {trimmed} IN {NULL_PLACEHOLDERS} THEN 0
                     WHEN {trimmed} RLIKE r'\A-?[0-9]{{1,18}}\z' THEN 1
                     WHEN {trimmed} RLIKE r'\A-?[0-9]+(?:\.[0-9]+)?\z' THEN 2
                     WHEN {trimmed} RLIKE r'\A{ISO_DATE_PATTERN}\z' AND try_cast({trimmed} AS DATE) IS NOT NULL THEN 3
                     ELSE 4 END AS `{name}`"""


def infer_types(df: DataFrame) -> DataFrame:
    """Count each column's values by type and infer the narrowest type that fits all non-missing values."""
    metrics = {
        f"{cell_type}_cells": f"count_if({{cell}} = {index})"
        for index, cell_type in enumerate(CELL_TYPES)
    }
    counts_df = summarise_columns(
        df.selectExpr(*map(_cell_type_index_sql, df.columns)), df.columns, **metrics
    )
    n_integer, n_decimal, n_date, n_text = (
        F.col(f"{cell_type}_cells") for cell_type in CELL_TYPES[1:]
    )
    n_present = n_integer + n_decimal + n_date + n_text
    cases = [
        (n_present == 0, "string"),
        (n_integer == n_present, "bigint"),
        (n_integer + n_decimal == n_present, "double"),
    ]
    return counts_df.withColumn(
        "inferred_type", first_match([*cases, (n_date == n_present, "date")], "string")
    )


def export_type_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each export column's type from a full scan, with per-type counts that expose nonconforming values."""
    return union_with_labels(
        {name: infer_types(read_table(spark, source, name)) for name in EXPORT_SCHEMAS},
        "dataset",
    )


def profile_string_lengths(df: DataFrame) -> DataFrame:
    """Compute the exact 90th percentile and maximum length of each string column.

    Lengths are pre-aggregated into a histogram. Even 1.5 million distinct lengths would take a terabyte of text,
    so a column's histogram always fits in one task.
    """
    column_names = string_columns(df)
    lengths_df = df.select([F.length(name).alias(name) for name in column_names])
    # Append an all-null row so that every column appears in the result even when the table is empty.
    lengths_df = union_by_name(
        [lengths_df, df.sparkSession.range(1, numPartitions=1).drop("id")]
    )
    unpivoted_df = lengths_df.unpivot([], column_names, "column_name", "length")
    histogram_df = unpivoted_df.groupBy("column_name", "length").agg(
        F.count("length").alias("cells")
    )
    return histogram_df.groupBy("column_name").agg(
        F.sum("cells").alias("filled_rows"),
        F.percentile("length", 0.9, F.col("cells")).alias("p90_length"),
        F.max("length").alias("max_length"),
    )


def column_length_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile string column lengths in the reporting tables, to size fields and detect pasted free text."""
    tables = read_star_tables(spark, source, REPORTING_TABLES)
    return union_with_labels(
        {name: profile_string_lengths(df) for name, df in tables.items()}, "table_name"
    )
