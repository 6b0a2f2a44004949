"""Helpers for column references, boolean conditions and value mapping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def first_match(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. A null condition does not match."""
    if not cases:
        return F.lit(default)
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise(default)


def map_values(
    col: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values by exact match against a static mapping. Pass the column as ``default`` to keep unmapped values."""
    keys_by_result: dict[Any, list[Any]] = {}
    for key, result in mapping.items():
        keys_by_result.setdefault(result, []).append(key)
    return first_match(
        [(column(col).isin(keys), result) for result, keys in keys_by_result.items()],
        default,
    )
