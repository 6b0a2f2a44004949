"""Exact quantiles for groups of any size, and imputation of missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName
from tilth.functions.numeric import null_if_nan
from tilth.operators.joins import attach_totals, join_null_safe, lookup_join
from tilth.operators.windows import group_total, running_total

BINS_PER_DOUBLING = 4096
_BELOW_SMALLEST_EXPONENT = -1075


def _bin(value: Column) -> Column:
    """Return a log-scale bin index that is non-decreasing in the value. Bins are about 0.02% wide at every magnitude."""
    magnitude = F.rint(
        (F.log2(F.abs(value)) - _BELOW_SMALLEST_EXPONENT) * BINS_PER_DOUBLING
    )
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * magnitude)


def exact_quantile(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = (), q: float = 0.5
) -> DataFrame:
    """Return each group's linearly interpolated ``quantile`` and its ``value_count``, ignoring null and NaN.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here equal values are counted
    before the shuffle, a fine-grained histogram locates the bin containing the quantile, and only the values in that
    bin are sorted. Groups without values are omitted.
    """
    counts_df = (
        df.select(*by, null_if_nan(value).alias("_value"))
        .groupBy(*by, "_value")
        .agg(F.count("_value").alias("_n"))
    )
    counts_df = counts_df.withColumn("_bin", _bin(F.col("_value")))
    bins_df = counts_df.groupBy(*by, "_bin").agg(F.sum("_n").alias("_size"))
    bins_df = bins_df.withColumns(
        {
            "_before": running_total("_size", "_bin", by) - F.col("_size"),
            "value_count": group_total("_size", by),
        }
    )

    rank = (F.col("value_count") - 1) * q
    lower_rank = F.floor(rank)
    upper_rank = F.ceil(rank)
    target_bins_df = bins_df.filter(
        (F.col("_before") <= upper_rank)
        & (F.col("_before") + F.col("_size") > F.greatest(lower_rank, F.lit(0)))
    )
    candidates_df = join_null_safe(counts_df, target_bins_df, [*by, "_bin"])
    candidates_df = candidates_df.withColumn(
        "_through", F.col("_before") + running_total("_n", "_value", [*by, "_bin"])
    )
    bounds_df = candidates_df.groupBy(*by, "value_count").agg(
        F.min(F.when(F.col("_through") > lower_rank, F.col("_value"))).alias("_low"),
        F.min(F.when(F.col("_through") > upper_rank, F.col("_value"))).alias("_high"),
    )

    low = F.col("_low")
    high = F.col("_high")
    weight = rank - lower_rank
    quantile = F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)
    return bounds_df.select(*by, quantile.alias("quantile"), "value_count")


def fill_from(
    df: DataFrame,
    fill_values_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Impute missing values from a lookup table of group keys, ``column_name`` and ``fill_value``.

    Rows with a null group key match no group and are not imputed.
    """
    pivoted_df = fill_values_df.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("column_name") == name, F.col("fill_value"))).alias(
                f"_fill_{name}"
            )
            for name in columns
        ]
    )
    joined_df = lookup_join(df, pivoted_df, by) if by else attach_totals(df, pivoted_df)
    imputed_columns = {
        name: F.coalesce(null_if_nan(name), f"_fill_{name}") for name in columns
    }
    return joined_df.withColumns(imputed_columns).select(df.columns)


def fill_with_median(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values in double columns with the exact group median, or the overall median if ``by`` is empty."""
    # ``exact_quantile`` uses its value counts twice. After ``unpivot``, Spark would rescan the input instead of reusing them.
    map_args = [arg for name in columns for arg in (F.lit(name), F.col(name))]
    unpivoted_df = df.select(
        *by, F.explode(F.create_map(*map_args)).alias("column_name", "_cell")
    )
    medians_df = exact_quantile(
        unpivoted_df, "_cell", [*by, "column_name"]
    ).withColumnRenamed("quantile", "fill_value")
    return fill_from(df, medians_df, columns, by)
