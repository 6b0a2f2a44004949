"""Load the BI model and check referential integrity between its fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import first_match
from tilth.functions.numeric import zero_if_null
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.schemas import FACT_TABLES, RELATIONSHIPS
from tilth.operators.joins import drill_across
from tilth.operators.merge import KeyViolation, require_unique
from tilth.operators.rows import union_with_labels
from tilth.session import map_concurrently
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import (
    Source,
    validate_schemas,
    read_star_tables,
    write_datasets,
    write_parquet,
)

# Dimensions referenced by a single-column foreign key, covering twelve relationships in total.
DIMENSION_KEYS = {
    dimension: relationship.keys[0]
    for dimension, relationship in RELATIONSHIPS.items()
    if len(relationship.keys) == 1
}

_RELATIONSHIP_COLUMNS = ["dimension_table", "fact_table"]


def validate_dimension(name: str, df: DataFrame) -> None:
    """Raise ``KeyViolation`` if the dimension has null or duplicate keys, or if ``dim_date`` has missing dates."""
    require_unique(df, DIMENSION_KEYS[name], name)
    if name == "dim_date":
        missing_days = df.agg(
            F.datediff(F.max("date"), F.min("date")) + 1 - F.count("*")
        ).first()[0]
        if missing_days:
            raise KeyViolation(f"dim_date lacks {missing_days} days")


def _count_rows_by_key(fact: str, df: DataFrame) -> DataFrame:
    """Count a fact table's rows per value of each foreign key, in a single scan."""
    foreign_keys = {
        dimension: key
        for dimension, key in DIMENSION_KEYS.items()
        if fact in RELATIONSHIPS[dimension].facts
    }
    dimension_table = first_match(
        [(F.grouping(key) == 0, dimension) for dimension, key in foreign_keys.items()]
    )
    counts_df = df.groupingSets(
        [[key] for key in foreign_keys.values()], *foreign_keys.values()
    ).agg(dimension_table.alias("dimension_table"), F.count("*").alias("fact_rows"))
    key_value = F.coalesce(
        *[F.col(key).cast("string") for key in foreign_keys.values()]
    )
    return counts_df.select("dimension_table", key_value.alias("key"), "fact_rows")


def compute_foreign_key_usage(tables: dict[str, DataFrame]) -> DataFrame:
    """Count fact rows per relationship and foreign key value, and flag whether the key exists in the dimension."""
    fact_keys_df = union_with_labels(
        {fact: _count_rows_by_key(fact, tables[fact]) for fact in FACT_TABLES},
        "fact_table",
    )
    key_dfs = {
        name: tables[name].select(F.col(key).cast("string").alias("key"))
        for name, key in DIMENSION_KEYS.items()
    }
    dimension_keys_df = union_with_labels(key_dfs, "dimension_table").withColumn(
        "is_listed", F.lit(True)
    )
    return fact_keys_df.join(
        dimension_keys_df, ["dimension_table", "key"], "left"
    ).fillna(False, ["is_listed"])


def bi_model_refresh(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Validate the model's tables, write them to ``out/TABLE``, and return match statistics for each relationship.

    Orphan fact rows (those whose key is missing from the dimension) are retained, since their revenue and visits are
    real. Their keys are written to ``out/orphan_keys`` for follow-up, and row counts for all keys to ``out/key_usage``.
    """
    out = out or new_scratch_path(spark, "model")
    tables = read_star_tables(spark, source, [*FACT_TABLES, *DIMENSION_KEYS], calendar)
    validate_schemas(spark, source, [name for name in tables if name != "dim_date"])
    map_concurrently(
        spark, lambda name: validate_dimension(name, tables[name]), DIMENSION_KEYS
    )
    usage_df = write_datasets(
        spark, {"key_usage": compute_foreign_key_usage(tables), **tables}, out
    )["key_usage"]

    is_matched = F.col("is_listed")
    fact_rows = F.col("fact_rows")
    is_orphan = ~is_matched & F.col("key").isNotNull()
    write_parquet(
        usage_df.filter(is_orphan).select(*_RELATIONSHIP_COLUMNS, "key", "fact_rows"),
        f"{out}/orphan_keys",
    )

    metrics = {
        "fact_rows": F.sum(fact_rows),
        "matched_rows": F.sum(F.when(is_matched, fact_rows)),
        "null_key_rows": F.sum(F.when(F.col("key").isNull(), fact_rows)),
        "orphan_rows": F.sum(F.when(is_orphan, fact_rows)),
        "orphan_keys": F.count_if(is_orphan),
    }
    match_stats_df = usage_df.groupBy(_RELATIONSHIP_COLUMNS).agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.count_if(is_matched).alias("used_members"),
    )
    member_counts = {
        name: tables[name].agg(F.count("*").alias("members")) for name in DIMENSION_KEYS
    }
    fact_table_cols = {
        name: F.explode(F.lit(list(RELATIONSHIPS[name].facts)))
        for name in DIMENSION_KEYS
    }
    relationship_dfs = {
        name: count_df.withColumn("fact_table", fact_table_cols[name])
        for name, count_df in member_counts.items()
    }
    return drill_across(
        union_with_labels(relationship_dfs, "dimension_table"),
        [match_stats_df],
        _RELATIONSHIP_COLUMNS,
    ).select(
        *_RELATIONSHIP_COLUMNS,
        *[zero_if_null(name).alias(name) for name in metrics],
        (F.col("members") - zero_if_null("used_members")).alias("unused_members"),
    )
