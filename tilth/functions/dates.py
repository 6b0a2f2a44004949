"""Date expressions for month and week keys, schedules and seasonality features."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName

DAYS_PER_YEAR = 365.25


def month_start(date_col: ColumnOrName = "date") -> Column:
    """Truncate a date to the month. Group by this and format afterwards: formatting every row is much slower."""
    return F.trunc(date_col, "month")


def month_label(date_col: ColumnOrName = "date") -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def week_start(date_col: ColumnOrName = "date") -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def count_scheduled_periods(
    start: ColumnOrName, end: ColumnOrName, step_days: int
) -> Column:
    """Count the full periods between two dates, with a minimum of one: 13 days is one week and 14 days is two."""
    return F.greatest(F.floor(F.datediff(end, start) / step_days), F.lit(1)).cast("int")


def yearly_fourier_terms(date_col: ColumnOrName = "date") -> dict[str, Column]:
    """Return sine and cosine terms for the day of year, which together model yearly seasonality of any phase."""
    angle = F.dayofyear(date_col) * (2 * math.pi / DAYS_PER_YEAR)
    return {"season_sin": F.sin(angle), "season_cos": F.cos(angle)}
