"""Helpers for computing totals for all selections of the report's division slicer at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName
from tilth.measures.definitions import merge_totals
from tilth.model.rules import ALL
from tilth.sources.tables import Source, read_table


def slicer_choices(spark: SparkSession, source: Source) -> DataFrame:
    """Return one ``selection`` row per division in ``dim_division``, plus the unfiltered ``ALL`` selection."""
    selections_df = read_table(spark, source, "dim_division").select(
        F.col("division_name").alias("selection")
    )
    return selections_df.union(spark.range(1, numPartitions=1).select(F.lit(ALL)))


def with_total_member(
    df: DataFrame, output_col: str, member: ColumnOrName
) -> DataFrame:
    """Emit each row once with ``output_col`` set to its member (unless null) and once with it set to ``ALL``."""
    return df.withColumn(output_col, F.explode(F.array(member, F.lit(ALL)))).filter(
        F.col(output_col).isNotNull()
    )


def merge_per_selection(
    spark: SparkSession,
    source: Source,
    partial_df: DataFrame,
    total_names: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Merge partial totals that have a ``division_id`` column, grouping by ``selection`` and the ``by`` keys.

    The division name from ``dim_division`` is available to ``by`` as ``listed_division``. Rows with a null or
    unmatched ``division_id`` count only towards the ``ALL`` selection.
    """
    divisions_df = read_table(spark, source, "dim_division")
    lookup_df = divisions_df.select(
        "division_id", F.col("division_name").alias("listed_division")
    )
    exploded_df = with_total_member(
        partial_df.join(lookup_df, "division_id", "left"),
        "selection",
        "listed_division",
    )
    return merge_totals(exploded_df, total_names, ["selection", *by])
