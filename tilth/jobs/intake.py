"""End-to-end export pipelines: ingest and clean raw files, merge into the star schema, and refresh the dashboard."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.numeric import zero_if_null
from tilth.functions.text import normalize_spelling
from tilth.jobs.landing import ingest_csv_files, workbook_ingest
from tilth.jobs.publishing import dashboard_publish, export_cleaning_run
from tilth.jobs.upserts import customer_upsert, sales_upsert, traffic_upsert
from tilth.model.rules import CHANNEL_ALIASES, TRAFFIC_CHANNELS
from tilth.model.schemas import EXPORT_SCHEMAS, MONEY_TOTAL, STORED_STAR_TABLES
from tilth.operators.joins import merge_aggregates
from tilth.operators.rows import aggregate_by_month, union_by_name
from tilth.session import map_concurrently
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import (
    Source,
    list_available_tables,
    validate_schemas,
    read_star_tables,
    read_table,
)
from tilth.sources.versioned import VersionedTable

# Maps each target table to its upsert job and its dashboard mart.
_UPSERT_JOBS = {
    "dim_customer": (customer_upsert, "data_customers"),
    "fact_sales": (sales_upsert, "data_sales"),
    "fact_web_traffic": (traffic_upsert, "data_traffic"),
}
_GROUP_KEYS = ["year_month", "division_name"]


def export_intake_run(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    drops: str = "",
    aliases: Mapping[str, str] = CHANNEL_ALIASES,
) -> DataFrame:
    """Ingest workbooks and CSV files, clean the combined rows, and return the data quality report.

    CSV files in ``drops/EXPORT`` are ingested exactly once into ``out/drops``; ``drops`` defaults to the source
    directory. Any workbooks in the source are ingested into ``out/workbooks``. Invalid files are listed with a reason
    in those two directories. The cleaned files and the report in ``out/cleaned`` cover all data ingested so far.
    """
    out = out or new_scratch_path(spark, "intake")
    validate_schemas(spark, source, ["dim_district"])
    raw_exports = ingest_csv_files(spark, drops or source, f"{out}/drops")
    extra_counts = {export: {"rows_from_workbooks": 0} for export in EXPORT_SCHEMAS}
    if list_available_tables(spark, source, ["export_workbooks"]):
        workbook_ingest(spark, source, f"{out}/workbooks")
        for export, workbook_df in read_star_tables(
            spark, f"{out}/workbooks", EXPORT_SCHEMAS
        ).items():
            raw_exports[export] = raw_exports[export].unionByName(workbook_df)
            extra_counts[export]["rows_from_workbooks"] = workbook_df.count()

    aliased_df = raw_exports["web_traffic_export"].filter(
        normalize_spelling("channel", TRAFFIC_CHANNELS).isin(list(aliases))
    )
    extra_counts["web_traffic_export"]["channel_aliases_applied"] = aliased_df.count()
    inputs = {**raw_exports, "dim_district": read_table(spark, source, "dim_district")}
    return export_cleaning_run(spark, inputs, f"{out}/cleaned", aliases, extra_counts)


def _compute_report_metrics(
    tables: Mapping[str, DataFrame], value_column: str
) -> DataFrame:
    def aggregate_monthly_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        agg_exprs = [
            expr.cast(MONEY_TOTAL).alias(metric) for metric, expr in metrics.items()
        ]
        return aggregate_by_month(df, *agg_exprs, by=["division_name"]).unpivot(
            _GROUP_KEYS, list(metrics), "metric", value_column
        )

    return union_by_name(
        [
            aggregate_monthly_metrics(
                tables["fact_sales"],
                revenue_bdt=F.sum("total_amount_bdt"),
                orders=F.count("*"),
            ),
            aggregate_monthly_metrics(
                tables["fact_web_traffic"],
                sessions=F.sum("sessions"),
                conversions=F.sum("conversions"),
            ),
            aggregate_monthly_metrics(
                tables["dim_customer"].withColumnRenamed("signup_date", "date"),
                new_customers=F.count("*"),
            ),
        ]
    )


def export_merge_refresh(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Upsert all three exports into a copy of the star schema, republish the dashboard, and compare its metrics.

    Each upsert writes its table and rejected rows to ``out/merged/TABLE``. ``out/dashboard`` is written only after all
    three complete. The upserts are idempotent, so an interrupted job can be rerun. Returns five metrics per month and
    division, with values from before (the source tables) and after (the published marts).
    """
    out = out or new_scratch_path(spark, "merge-refresh")
    validate_schemas(spark, source, [*STORED_STAR_TABLES, *EXPORT_SCHEMAS])

    def upsert_table(table: str) -> DataFrame:
        _UPSERT_JOBS[table][0](spark, source, f"{out}/merged/{table}")
        return VersionedTable(spark, f"{out}/merged/{table}/table").read()

    source_tables = read_star_tables(spark, source, STORED_STAR_TABLES)
    merged_tables = dict(
        zip(_UPSERT_JOBS, map_concurrently(spark, upsert_table, _UPSERT_JOBS))
    )
    dashboard_publish(spark, source_tables | merged_tables, f"{out}/dashboard")
    published_tables = {
        table: spark.read.schema(merged_tables[table].schema).parquet(
            f"{out}/dashboard/marts/{mart}"
        )
        for table, (_, mart) in _UPSERT_JOBS.items()
    }
    snapshots = {"value_before": source_tables, "value_after": published_tables}
    keys = ["metric", *_GROUP_KEYS]
    comparison_df = merge_aggregates(
        [_compute_report_metrics(tables, name) for name, tables in snapshots.items()],
        keys,
    )
    return comparison_df.select(
        *keys, *[zero_if_null(name).alias(name) for name in snapshots]
    )
