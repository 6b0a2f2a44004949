"""Window function helpers.

Each window partition is processed by a single task. Use these only on data that is already aggregated by day, month
or dimension member, never on raw fact table rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName
from tilth.functions.numeric import zero_if_null


def previous_value(
    value: ColumnOrName, order_by: ColumnOrName, by: Sequence[ColumnOrName] = ()
) -> Column:
    """Return the value from the preceding row, regardless of gaps. On a gapless spine this is the previous period."""
    return F.lag(value).over(Window.partitionBy(*by).orderBy(order_by))


def running_total(
    value: ColumnOrName, order_by: ColumnOrName, by: Sequence[ColumnOrName] = ()
) -> Column:
    """Return the cumulative sum up to and including each row. It is null until the first non-null value."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window)


def year_to_date(
    value: ColumnOrName, date_col: ColumnOrName, by: Sequence[ColumnOrName] = ()
) -> Column:
    """Return a running total that resets each calendar year."""
    return running_total(value, date_col, [*by, F.year(date_col)])


def group_total(value: ColumnOrName, by: Sequence[ColumnOrName] = ()) -> Column:
    """Return the group's total on each of its rows, for computing shares without a second scan."""
    return F.sum(value).over(Window.partitionBy(*by))


def rank_members(value: ColumnOrName, by: Sequence[ColumnOrName] = ()) -> Column:
    """Rank by descending value, treating null as zero. Ties share a rank and leave a gap."""
    return F.rank().over(Window.partitionBy(*by).orderBy(zero_if_null(value).desc()))


def assign_run_numbers(
    df: DataFrame, by: Sequence[str], start_col: str, end_col: str, max_gap_days: int
) -> DataFrame:
    """Add ``run_no``, grouping a key's date ranges that overlap or are at most ``max_gap_days`` apart (gaps and islands)."""
    window = Window.partitionBy(*by).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = df.withColumn(
        "_opens",
        F.coalesce(F.datediff(start_col, max_previous_end) > max_gap_days, F.lit(True)),
    )
    return flagged_df.withColumn("run_no", F.count_if("_opens").over(window)).drop(
        "_opens"
    )
