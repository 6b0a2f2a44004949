"""Unioning, reshaping and deduplicating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName, column, quoted
from tilth.functions.dates import month_label, month_start, count_scheduled_periods
from tilth.functions.numeric import null_if_nan


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    dfs_by_name: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Like ``union_by_name``, but add each DataFrame's name as the first column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: null_if_nan(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def summarise_columns(
    df: DataFrame, column_names: Sequence[str], **metrics: str
) -> DataFrame:
    """Compute metrics for the given columns in a single pass, returning one row per ``column_name``.

    Each metric is a SQL aggregate template, in which ``{cell}`` is the column and ``{position}`` its one-based index.
    """
    fields_template = ", ".join(f"{sql} AS {metric}" for metric, sql in metrics.items())
    structs = [
        f"struct({fields_template.format(cell=quoted(name), position=i)})"
        for i, name in enumerate(column_names, 1)
    ]
    metrics_by_column = F.map_from_arrays(
        F.lit(list(column_names)), F.expr(f"array({', '.join(structs)})")
    )
    summaries_df = df.agg(metrics_by_column.alias("summaries")).select(
        F.explode("summaries").alias("column_name", "figures")
    )
    return summaries_df.select("column_name", "figures.*")


def aggregate_by_month(
    df: DataFrame, *agg_exprs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by the ``year_month`` of the ``date`` column and any additional grouping keys."""
    monthly_df = df.groupBy(month_start().alias("year_month"), *by).agg(*agg_exprs)
    return monthly_df.withColumn("year_month", month_label("year_month"))


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key in ascending order, nulls first.

    Uses an aggregate rather than a ranking window, so that hot keys are partially aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    first_df = df.groupBy(key).agg(
        F.min(F.struct(*order_by, *other_cols)).alias("_first")
    )
    return first_df.select(key, "_first.*").select(df.columns)


def expand_schedule(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, step_days: int
) -> DataFrame:
    """Explode each row into one row per scheduled period, adding a zero-based ``period_no`` and a ``due_date``.

    Rows whose start is after their end are dropped.
    """
    period_numbers = F.sequence(
        F.lit(0), count_scheduled_periods(start, end, step_days) - 1
    )
    periods_df = df.filter(column(start) <= column(end)).withColumn(
        "period_no", F.explode(period_numbers)
    )
    return periods_df.withColumn(
        "due_date", F.date_add(start, F.col("period_no") * step_days)
    )
