"""Strict parsing of string columns into typed values. Malformed values become null and never fail a job.

Spark's casts are too lenient for the exports: they accept ``1e3``, ``NaN`` and ``2d`` as numbers and ``2025`` as a
date. Each value must therefore match a regex, ignoring leading and trailing whitespace, before it is cast.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tilth.functions.columns import ColumnOrName, column
from tilth.functions.text import strip_whitespace

NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+(?:\.0+)?"
YEAR_PATTERN = r"(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
YEAR_FIRST_DATE_PATTERN = YEAR_PATTERN + r"-[0-9]{1,2}-[0-9]{1,2}(?s:[ T].*)?"
DAY_FIRST_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(" + YEAR_PATTERN + ")"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire string."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(
    text: ColumnOrName, pattern: str, cast_fn: Callable[[Column], Column]
) -> Column:
    # Most values are clean, so only strip whitespace when the raw value doesn't match.
    raw = column(text)
    stripped = strip_whitespace(text)
    return cast_fn(
        F.when(is_full_match(raw, pattern), raw).when(
            is_full_match(stripped, pattern), stripped
        )
    )


def parse_whole(text: ColumnOrName) -> Column:
    """Parse a bigint. ``3.0`` becomes 3, while ``3.5`` becomes null."""
    return _cast_if_matches(
        text,
        INTEGER_PATTERN,
        lambda col: F.substring_index(col, ".", 1).try_cast("long"),
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a double from plain decimal notation. Values with too many digits to fit become null."""
    return _cast_if_matches(
        text,
        r"(?![+-]?0*+[0-9]{309})" + NUMBER_PATTERN,
        lambda col: col.try_cast("double"),
    )


def parse_decimal(text: ColumnOrName, decimal_type: DecimalType) -> Column:
    """Parse a decimal of the given type. Extra decimal places are rounded half away from zero."""
    return _cast_if_matches(
        text, NUMBER_PATTERN, lambda col: col.try_cast(decimal_type)
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Year 0000 is rejected."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, lambda col: col.try_cast("date"))


def parse_mixed_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day date, ignoring any time part, or a day/month/year date. Never infers month-first."""

    def parse_day_first(col: Column) -> Column:
        return F.regexp_replace(col, DAY_FIRST_DATE_PATTERN, "$3-$2-$1").try_cast(
            "date"
        )

    return F.coalesce(
        _cast_if_matches(
            text, YEAR_FIRST_DATE_PATTERN, lambda col: col.try_cast("date")
        ),
        _cast_if_matches(text, DAY_FIRST_DATE_PATTERN, parse_day_first),
    )


def parse_columns(schema: StructType) -> dict[str, Column]:
    """Return ``withColumns`` expressions that parse each string column the schema declares as numeric or date."""
    parsers = {
        LongType(): parse_whole,
        DoubleType(): parse_number,
        DateType(): parse_date,
    }
    parsed_cols = {}
    for field in schema:
        if isinstance(field.dataType, DecimalType):
            parsed_cols[field.name] = parse_decimal(field.name, field.dataType)
        elif field.dataType != StringType():
            parsed_cols[field.name] = parsers[field.dataType](field.name)
    return parsed_cols
