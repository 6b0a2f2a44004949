"""Iterative proportional fitting (Deming and Stephan, 1940) of a rate with one factor per category.

Each contingency table cell has an ``exposure`` and an ``observed`` count. The fit finds one factor per level of every
category such that exposure times the cell's factors sums to the observed marginal total of each level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.numeric import zero_if_null
from tilth.operators.windows import group_total
from tilth.sources.scratch import checkpoint

# Search directions: each cell's log-scale updates from the latest sweep and from the three previous iterations.
_DIRECTION_COLUMNS = ("_sweep", "_move_1", "_move_2", "_move_3")

# The fit is diverging if a cell's log-scale step still exceeds _DRIFT while the margins are already within _CLOSE.
_DRIFT, _CLOSE = 0.5, 1e-6


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit fails to converge."""


@dataclass(frozen=True)
class MarginFit:
    """A raking result: the cells with ``fitted`` and a ``CATEGORY_factor`` column per category, and the iteration count."""

    cells: DataFrame
    iterations: int


def _raking_sweep(cells_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Scale the cells to match each category's margins in turn, recording the log adjustments in ``_sweep``."""
    cells_df = cells_df.withColumn("_sweep", F.array())
    for category in categories:
        adjustment = F.try_divide(
            group_total("observed", [category]), group_total("fitted", [category])
        )
        scaled_columns = {
            name: F.col(name) * zero_if_null("_step")
            for name in ("fitted", f"{category}_factor")
        }
        log_adjustments = F.concat("_sweep", F.array(zero_if_null(F.log("_step"))))
        cells_df = cells_df.withColumn("_step", adjustment).withColumns(
            {**scaled_columns, "_sweep": log_adjustments}
        )
    return checkpoint(cells_df.drop("_step"))


def _newton_step_weights(
    cells_df: DataFrame, num_categories: int
) -> tuple[float, list[float]]:
    """Return the sweep's largest log adjustment and the direction weights from a Newton step on the Poisson likelihood."""
    directions = [
        f"({' + '.join(f'{name}[{i}]' for i in range(num_categories))})"
        for name in _DIRECTION_COLUMNS
    ]
    gradient_exprs = [
        f"sum((observed - fitted) * {direction})" for direction in directions
    ]
    hessian_exprs = [
        f"sum(fitted * {left} * {right})" for left in directions for right in directions
    ]
    max_adjustment_expr = "max(greatest(array_max(_sweep), -array_min(_sweep)))"
    max_adjustment, *sums = (
        value or 0.0
        for value in cells_df.selectExpr(
            max_adjustment_expr, *gradient_exprs, *hessian_exprs
        ).first()
    )
    gradient, *hessian = np.reshape(sums, (-1, len(directions)))
    scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1))
    return (
        max_adjustment,
        (
            np.linalg.lstsq(
                hessian / np.outer(scale, scale), gradient / scale, rcond=1e-10
            )[0]
            / scale
        ).tolist(),
    )


def fit_margins(
    cells_df: DataFrame,
    categories: Sequence[str],
    tolerance: float = 1e-12,
    max_iterations: int = 200,
) -> MarginFit:
    """Iterate until every marginal total matches within the relative ``tolerance``, or raise ``ConvergenceError``.

    Each sweep is followed by a step along the best linear combination of recent updates (Cragg and Levy, 1969). This
    reduces a slowly converging fit from hundreds of Spark jobs to one or two dozen, and detects just as quickly when
    there is no finite solution.
    """
    factor_cols = [f"{category}_factor" for category in categories]
    initial_columns = {
        "fitted": F.col("exposure").cast("double"),
        **dict.fromkeys(factor_cols, F.lit(1.0)),
    }
    cells_df = cells_df.withColumns(
        {
            **initial_columns,
            **dict.fromkeys(_DIRECTION_COLUMNS, F.lit([0.0] * len(categories))),
        }
    )
    for iteration in range(1, max_iterations + 1):
        cells_df = _raking_sweep(cells_df, categories)
        max_adjustment, weights = _newton_step_weights(cells_df, len(categories))
        # The first sweep may have set cells to zero, which the log adjustments don't capture.
        if max_adjustment <= tolerance and iteration > 1:
            return MarginFit(cells_df.drop(*_DIRECTION_COLUMNS), iteration)
        steps = [
            sum(
                weight * F.col(name)[i]
                for name, weight in zip(_DIRECTION_COLUMNS, weights)
            )
            for i in range(len(factor_cols))
        ]
        max_step = (
            cells_df.filter("fitted > 0")
            .agg(zero_if_null(F.max(F.abs(sum(steps)))))
            .first()[0]
        )
        if max_adjustment < _CLOSE and max_step > _DRIFT:
            break
        steps = [step / max(max_step, 1) for step in steps]
        total_update = F.array(
            *[step + F.col("_sweep")[i] for i, step in enumerate(steps)]
        )
        scaled_columns = {
            name: F.col(name) * F.exp(step)
            for name, step in [*zip(factor_cols, steps), ("fitted", sum(steps))]
        }
        masked_columns = {
            name: F.when(F.col(name) > 0, value).otherwise(0.0)
            for name, value in scaled_columns.items()
        }
        cells_df = cells_df.withColumns(
            {
                **masked_columns,
                **dict(
                    zip(
                        _DIRECTION_COLUMNS[1:],
                        [total_update, *map(F.col, _DIRECTION_COLUMNS[1:])],
                    )
                ),
            }
        )
    raise ConvergenceError(
        f"the totals of {', '.join(categories)} have no fit after {iteration} iterations"
    )
