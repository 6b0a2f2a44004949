"""Clean the three raw, all-string exports into typed tables.

Each ``repair_*`` function returns the cleaned columns plus a ``defects`` struct recording the row's data quality
issues, so that defects can be counted in the same pass that writes the rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tilth.functions.columns import map_values
from tilth.functions.numeric import HUNDREDTH
from tilth.functions.parsing import (
    parse_columns,
    parse_decimal,
    parse_mixed_date,
    parse_number,
)
from tilth.functions.text import fold_case, normalize_spelling, strip_whitespace
from tilth.model.rules import TRAFFIC_CHANNELS, farm_segment
from tilth.model.schemas import RELATIONSHIPS, SIGNUP_SCHEMA, STAR_SCHEMAS
from tilth.operators.copies import count_duplicates
from tilth.operators.quantiles import fill_from, fill_with_median
from tilth.sources.scratch import materialize, new_scratch_path
from tilth.sources.tables import Source, read_table, write_parquet

MEDIAN_IMPUTED_COLUMNS = ("bounce_rate_pct", "avg_session_duration_sec")

# Accuracy for percentile_approx: the relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 2000


def _derive_conversions(sessions: Column, rate_text: Column) -> Column:
    """Multiply sessions by the raw conversion rate using decimal arithmetic, rounding half to even.

    With doubles, 1,500 sessions at 4.1% would fall just short of 61.5, so they are only a fallback on decimal overflow.
    """
    exact = sessions.try_cast("decimal(12,0)") * parse_decimal(
        rate_text, DecimalType(25, 20)
    )
    approx = F.rint(sessions * parse_number(rate_text) / 100)
    return F.coalesce(
        (F.bround(exact, -2) * HUNDREDTH).try_cast("long"), approx.try_cast("long")
    )


def repair_traffic(
    raw: DataFrame,
    channels: Sequence[str] = TRAFFIC_CHANNELS,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Normalize channels, deduplicate, parse column types and impute missing values, in that order.

    The order matters: rows that differ only in channel case are duplicates, and duplicates must not skew the medians.
    ``aliases`` maps additional channel names, in their capitalized form, to the canonical ones.
    """
    normalized_df = raw.withColumn("channel", normalize_spelling("channel", channels))
    deduped_df = count_duplicates(
        normalized_df.withColumn(
            "channel", map_values("channel", aliases or {}, F.col("channel"))
        )
    )
    raw_text_cols = {
        "conversions_text": F.col("conversions"),
        "rate_text": F.col("conversion_rate_pct"),
    }
    typed_df = deduped_df.withColumns(
        {**raw_text_cols, **parse_columns(STAR_SCHEMAS["fact_web_traffic"])}
    )
    defects = F.struct(
        (F.col("copies") - 1).alias("duplicate_rows_removed"),
        (F.col("conversions_text").isNotNull() & F.col("conversions").isNull()).alias(
            "non_numeric_conversions_fixed"
        ),
        *[
            F.col(name).isNull().alias(f"missing_{name}_imputed_by_division_median")
            for name in MEDIAN_IMPUTED_COLUMNS
        ],
    )
    conversions = F.coalesce(
        "conversions", _derive_conversions(F.col("sessions"), F.col("rate_text"))
    )
    flagged_df = typed_df.withColumns(
        {"defects": defects, "conversions": conversions}
    ).select(*raw.columns, "defects")
    # Both the medians and the imputation read these rows, so materialize them to deduplicate and parse only once.
    return fill_with_median(
        materialize(flagged_df), MEDIAN_IMPUTED_COLUMNS, ["division_name"]
    )


def repair_sales(raw: DataFrame) -> DataFrame:
    """Parse mixed-format dates and column types, and replace invalid quantities with the median of the valid ones.

    The median may be fractional, so quantity is cast to double. The billed amount is never recomputed.
    """
    typed_df = raw.withColumns(
        {
            **parse_columns(STAR_SCHEMAS["fact_sales"]),
            "date": parse_mixed_date("date"),
            "date_text": F.col("date"),
        }
    )
    is_negative = F.col("quantity") < 0
    defects = F.struct(
        F.col("date_text").contains("/").alias("mixed_date_formats_standardized"),
        is_negative.alias("invalid_negative_quantity_fixed"),
    )
    flagged_df = typed_df.withColumns(
        {
            "defects": defects,
            "quantity": F.when(~is_negative, F.col("quantity").cast("double")),
        }
    )
    return fill_with_median(flagged_df.drop("date_text"), ["quantity"])


def repair_customers(raw: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Normalize district names, parse column types, and impute missing divisions where the district is unambiguous."""
    district_lookup_df = (
        districts_df.groupBy("district_name")
        .agg(F.when(F.count("*") == 1, F.min("division_name")).alias("only_division"))
        .groupBy(fold_case("district_name").alias("folded"))
        .agg(
            F.min("district_name").alias("spelling"),
            F.min_by("only_division", "district_name").alias("implied"),
        )
    )
    stripped_name = strip_whitespace("district_name")
    repair_exprs = {
        "defects": F.struct(
            F.col("division_name")
            .isNull()
            .alias("missing_division_imputed_via_district_lookup")
        ),
        "district_name": F.coalesce("spelling", F.initcap(stripped_name)),
        "division_name": F.coalesce("division_name", "implied"),
    }
    joined_df = raw.withColumn("folded", fold_case(stripped_name)).join(
        district_lookup_df, "folded", "left"
    )
    return joined_df.withColumns(
        {**repair_exprs, **parse_columns(SIGNUP_SCHEMA)}
    ).select(*raw.columns, "defects")


def clean_traffic_export(
    spark: SparkSession,
    source: Source,
    channels: Sequence[str] = TRAFFIC_CHANNELS,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean the web traffic export: normalize channels, deduplicate, parse types and impute missing values."""
    return repair_traffic(
        read_table(spark, source, "web_traffic_export"), channels, aliases
    ).drop("defects")


def clean_sales_export(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the sales export, keeping every row: standardize dates, parse types and replace invalid quantities."""
    return repair_sales(read_table(spark, source, "sales_export")).drop("defects")


def clean_customers_export(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the sign-up export, keeping every row: normalize districts, parse types and impute missing divisions."""
    raw = read_table(spark, source, "customers_export")
    districts_df = read_table(spark, source, "dim_district")
    return repair_customers(raw, districts_df).drop("defects")


def customer_dimension_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build the customer dimension from cleaned sign-up records, adding a farm-size segment and geography IDs."""
    district_keys = list(RELATIONSHIPS["dim_district"].keys)
    return (
        clean_customers_export(spark, source)
        .withColumn("customer_segment", farm_segment())
        .join(
            read_table(spark, source, "dim_district").select(
                *district_keys, "district_id"
            ),
            district_keys,
            "left",
        )
        .join(
            read_table(spark, source, "dim_division").select(
                "division_name", "division_id"
            ),
            "division_name",
            "left",
        )
        .select(STAR_SCHEMAS["dim_customer"].names)
    )


def approx_median_fill(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Impute missing bounce rates and durations with approximate division medians, without shuffling the export.

    Writes all rows to ``out/web_traffic_filled``. The fill values are written to ``out/fill_values`` and returned.
    """
    out = out or new_scratch_path(spark, "median-fill")
    raw = read_table(spark, source, "web_traffic_export")
    typed_df = raw.withColumns(
        {name: parse_number(name) for name in MEDIAN_IMPUTED_COLUMNS}
    )
    fill_values_df = (
        typed_df.filter(F.col("division_name").isNotNull())
        .unpivot("division_name", list(MEDIAN_IMPUTED_COLUMNS), "column_name", "cell")
        .groupBy("division_name", "column_name")
        .agg(
            F.count("cell").alias("present_cells"),
            F.count_if(F.col("cell").isNull()).alias("missing_cells"),
            F.percentile_approx("cell", 0.5, MEDIAN_ACCURACY).alias("fill_value"),
        )
    )
    # percentile_approx can vary between evaluations, so the persisted values are both applied and returned.
    fill_values_df = write_parquet(fill_values_df, f"{out}/fill_values")
    write_parquet(
        fill_from(typed_df, fill_values_df, MEDIAN_IMPUTED_COLUMNS, ["division_name"]),
        f"{out}/web_traffic_filled",
    )
    return fill_values_df
