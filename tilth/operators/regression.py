"""Ordinary least squares for many groups and targets at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is collinear, and gets a coefficient of 0, if earlier features explain all but this fraction of its variance.
COLLINEARITY_TOLERANCE = 1e-9


def fit_least_squares(
    df: DataFrame,
    targets: Sequence[str],
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Regress each target on the features and an intercept, per group. Inputs must not contain missing values.

    Returns the group keys, ``observations``, and a struct ``TARGET_fit`` with ``intercept``, a coefficient named after
    each feature, ``r_squared`` (null for a constant target) and the target's ``mean``. A single aggregation reduces
    each group, whatever its size, to one row holding its covariance matrix, which is solved by Gauss-Jordan elimination.

    Covariances are computed from raw sums of products, at a third of the cost of ``covar_pop``. Centre a column first
    if its mean is many thousands of times its standard deviation.
    """
    variables = [f"double(`{name}`)" for name in [*features, *targets]]

    def covariance_row_sql(left: str) -> str:
        product_sums = (
            f"sum({min(left, right)} * {max(left, right)})" for right in variables
        )
        return ", ".join(
            f"{total} / count(*) - avg({left}) * avg({right})"
            for total, right in zip(product_sums, variables)
        )

    moments_df = df.groupBy(*by).agg(
        F.count("*").alias("observations"),
        F.expr(
            f"array({', '.join(f'avg({variable})' for variable in variables)}) AS means"
        ),
        F.expr(
            f"array({', '.join(f'min({variable}) < max({variable})' for variable in variables)}) AS varies"
        ),
        F.expr(
            f"array({', '.join(f'array({covariance_row_sql(variable)})' for variable in variables)}) AS matrix"
        ),
    )
    # A constant column must have exactly zero variance, which a difference of floating-point sums doesn't guarantee.
    elimination_sql = f"""aggregate(sequence(0, {len(features) - 1}), matrix, (m, p) ->
        transform(m, (line, i) -> transform(line, (cell, j) -> CASE
            WHEN NOT varies[j] THEN 0
            WHEN NOT varies[p] OR m[p][p] <= {COLLINEARITY_TOLERANCE} * matrix[p][p] THEN if(i = p, 0, cell)
            WHEN i = p THEN cell / m[p][p]
            ELSE cell - line[p] * m[p][j] / m[p][p] END))) AS solved"""

    def fit_struct_sql(target: str, index: int) -> str:
        mean_effect = " + ".join(
            f"solved[{i}][{index}] * means[{i}]" for i in range(len(features))
        )
        coefficients = ", ".join(
            f"solved[{i}][{index}] AS `{feature}`" for i, feature in enumerate(features)
        )
        r_squared = f"if(varies[{index}], 1 - try_divide(solved[{index}][{index}], matrix[{index}][{index}]), NULL)"
        fields = f"means[{index}] - ({mean_effect}) AS intercept, {coefficients}, {r_squared} AS r_squared, means[{index}] AS mean"
        return f"struct({fields}) AS `{target}_fit`"

    fit_exprs = [
        fit_struct_sql(target, index)
        for index, target in enumerate(targets, len(features))
    ]
    return moments_df.selectExpr("*", elimination_sql).selectExpr(
        *by, "observations", *fit_exprs
    )


def predicted_value(target: str, features: Sequence[str]) -> Column:
    """Return the prediction for a row that contains the feature columns and the ``TARGET_fit`` struct."""
    weighted_sum = " + ".join(
        f"`{target}_fit`.`{feature}` * `{feature}`" for feature in features
    )
    return F.expr(f"`{target}_fit`.intercept + {weighted_sum}")
