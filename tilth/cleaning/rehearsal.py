"""Inject defects into clean tables at known rates, to test and score the cleaning logic at full scale."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.cleaning.exports import repair_customers, repair_sales, repair_traffic
from tilth.model.schemas import EXPORT_SCHEMAS
from tilth.operators.rows import nan_to_null, union_with_labels
from tilth.operators.sampling import exact_sample_conditions
from tilth.session import map_concurrently
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import Source, read_table, write_parquet


@dataclass(frozen=True)
class Defect:
    """A corruption applied to one column in a fraction of the rows. If ``column`` is None, rows are duplicated."""

    name: str
    share: float
    column: str | None = None
    damage: Callable[[Column], Column] = lambda col: F.lit(None)
    as_text: bool = False

    def rows_hit(self, total_rows: int) -> int:
        """Return the exact number of rows to corrupt, rounded down."""
        return math.floor(total_rows * Fraction(str(self.share)))


TRAFFIC_DEFECTS = (
    Defect("lower", 0.15, "channel", F.lower),
    Defect("pad", 0.10, "channel", lambda col: F.concat(F.lit(" "), col, F.lit("  "))),
    Defect("no_bounce", 0.04, "bounce_rate_pct"),
    Defect("no_duration", 0.03, "avg_session_duration_sec"),
    Defect("placeholder", 0.01, "conversions", lambda col: F.lit("N/A"), as_text=True),
    Defect("duplicate", 0.01),
)

SALES_DEFECTS = (
    Defect(
        "day_first",
        0.20,
        "date",
        lambda col: F.date_format(col, "dd/MM/yyyy"),
        as_text=True,
    ),
    Defect("negative", 0.005, "quantity", lambda col: F.lit(-1)),
)

CUSTOMER_DEFECTS = (
    Defect("no_division", 0.03, "division_name"),
    Defect(
        "upper", 0.08, "district_name", lambda col: F.concat(F.upper(col), F.lit(" "))
    ),
)

# Maps each export to its source table in the star schema and its defects. A table's first column is its key.
EXPORT_DEFECT_SPECS = {
    "web_traffic_export": ("fact_web_traffic", TRAFFIC_DEFECTS),
    "sales_export": ("fact_sales", SALES_DEFECTS),
    "customers_export": ("dim_customer", CUSTOMER_DEFECTS),
}


def inject_defects(
    df: DataFrame, key: str, defects: Sequence[Defect], seed: int
) -> DataFrame:
    """Apply the defects in order, each to its own deterministic sample of exactly its share of the rows.

    Adds ``defects``, listing the defects applied to each row, and ``copy_no``, numbering a row's copies from 1.
    """
    sample_conditions = exact_sample_conditions(
        df, key, {defect.name: defect.rows_hit for defect in defects}, seed
    )
    dirty_df, copy_count = df, F.lit(1)
    for defect in defects:
        if defect.column is None:
            copy_count = copy_count + sample_conditions[defect.name].cast("int")
        else:
            col = (
                F.col(defect.column).cast("string")
                if defect.as_text
                else F.col(defect.column)
            )
            dirty_df = dirty_df.withColumn(
                defect.column,
                F.when(sample_conditions[defect.name], defect.damage(col)).otherwise(
                    col
                ),
            )
    defect_names = F.concat_ws(
        ",",
        *[F.when(is_sampled, name) for name, is_sampled in sample_conditions.items()],
    )
    return dirty_df.withColumn("defects", defect_names).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), copy_count))
    )


def defect_injection(spark: SparkSession, source: Source, seed: int = 42) -> DataFrame:
    """Inject typical export defects into the traffic table at exact rates, listing those applied to each row."""
    dirty_df = inject_defects(
        read_table(spark, source, "fact_web_traffic"),
        "traffic_id",
        TRAFFIC_DEFECTS,
        seed,
    )
    affected_columns = dict.fromkeys(
        defect.column for defect in TRAFFIC_DEFECTS if defect.column
    )
    return dirty_df.select(
        "traffic_id", "copy_no", "date", *affected_columns, "defects"
    )


def _read_ground_truth(
    spark: SparkSession, source: Source, export_name: str
) -> DataFrame:
    return nan_to_null(
        read_table(spark, source, EXPORT_DEFECT_SPECS[export_name][0]).select(
            EXPORT_SCHEMAS[export_name].names
        )
    )


def _cast_to_strings(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    return df.select([F.col(name).cast("string") for name in column_names])


def rehearsal_exports_publish(
    spark: SparkSession, source: Source, out: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate all three dirty exports from the star schema in ``out``, as full-scale test input for other jobs.

    An extra ``defects`` column lists each row's defects. Returns the number of source rows affected by each defect.
    """
    out = out or new_scratch_path(spark, "rehearsal")

    def publish_export(export_name: str) -> DataFrame:
        truth_df = _read_ground_truth(spark, source, export_name)
        dirty_df = inject_defects(
            truth_df, truth_df.columns[0], EXPORT_DEFECT_SPECS[export_name][1], seed
        )
        written_df = write_parquet(
            _cast_to_strings(dirty_df, dirty_df.columns), f"{out}/{export_name}.parquet"
        )
        affected_df = written_df.filter(
            (F.col("copy_no") == "1") & (F.col("defects") != "")
        )
        return affected_df.select(F.explode(F.split("defects", ",")).alias("defect"))

    defects_df = union_with_labels(
        dict(
            zip(EXPORT_SCHEMAS, map_concurrently(spark, publish_export, EXPORT_SCHEMAS))
        ),
        "dataset",
    )
    return defects_df.groupBy("dataset", "defect").agg(F.count("*").alias("rows_hit"))


def score_repair(
    truth_df: DataFrame,
    key: str,
    defects: Sequence[Defect],
    repair_fn: Callable[[DataFrame], DataFrame],
    seed: int,
) -> DataFrame:
    """Inject defects into a table, repair it as an all-string export, and count the values restored per defect.

    For a defect that duplicates rows, the counts are the duplicates added and the duplicates removed.
    """
    dirty_df = inject_defects(truth_df, key, defects, seed)
    repaired_df = repair_fn(_cast_to_strings(dirty_df, truth_df.columns))
    affected_df = dirty_df.filter(
        (F.col("copy_no") == 1) & (F.col("defects") != "")
    ).select(key, "defects")
    comparison_df = affected_df.join(
        truth_df.select(key, F.struct("*").alias("was")), key
    )
    repaired_by_key_df = repaired_df.groupBy(key).agg(
        F.min(F.struct(*truth_df.columns)).alias("now"), F.count("*").alias("rows_left")
    )
    comparison_df = comparison_df.join(repaired_by_key_df, key)

    def build_outcome(defect: Defect) -> Column:
        column_name = defect.column
        expected, actual = (
            (F.col("was")[column_name], F.col("now")[column_name])
            if column_name
            else (F.lit(1), F.col("rows_left"))
        )
        is_numeric = dict(truth_df.dtypes).get(column_name) in ("bigint", "double")
        return F.struct(
            F.lit(defect.name).alias("defect"),
            F.lit(column_name).cast("string").alias("column_name"),
            (
                expected.isNotNull()
                & (F.find_in_set(F.lit(defect.name), "defects") > 0)
            ).alias("damaged"),
            (expected == actual).alias("restored"),
            (F.abs(expected - actual) if is_numeric else F.lit(None))
            .cast("double")
            .alias("error"),
        )

    outcomes_df = comparison_df.select(F.inline(F.array(*map(build_outcome, defects))))
    return (
        outcomes_df.filter("damaged")
        .groupBy("defect", "column_name")
        .agg(
            F.count("*").alias("cells_damaged"),
            F.count_if("restored").alias("cells_restored"),
            F.avg("error").alias("mean_abs_error"),
        )
    )


def cleaning_rehearsal(
    spark: SparkSession, source: Source, seed: int = 42
) -> DataFrame:
    """Score how well cleaning repairs each defect type, using the star schema tables as ground truth.

    Spelling and date repairs should restore every value. Imputation is approximate, so it is measured by mean
    absolute error.
    """
    districts_df = read_table(spark, source, "dim_district")
    repair_fns = {
        "web_traffic_export": repair_traffic,
        "sales_export": repair_sales,
        "customers_export": lambda raw: repair_customers(raw, districts_df),
    }

    def score_export(export_name: str) -> DataFrame:
        truth_df = _read_ground_truth(spark, source, export_name)
        return score_repair(
            truth_df,
            truth_df.columns[0],
            EXPORT_DEFECT_SPECS[export_name][1],
            repair_fns[export_name],
            seed,
        )

    return union_with_labels(
        dict(
            zip(EXPORT_SCHEMAS, map_concurrently(spark, score_export, EXPORT_SCHEMAS))
        ),
        "dataset",
    )
