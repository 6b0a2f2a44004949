"""Ingest raw exports from workbooks or CSV files into landing tables as unmodified strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.cleaning.profiling import profile_text_columns
from tilth.functions.columns import all_of, first_match
from tilth.model.schemas import EXPORT_SCHEMAS, STRING, columns
from tilth.operators.joins import broadcast_if_small
from tilth.session import map_concurrently
from tilth.sources.csv import READ_OPTIONS
from tilth.sources.files import list_names
from tilth.sources.scratch import materialize, new_scratch_path
from tilth.sources.tables import Source, read_table, write_datasets
from tilth.sources.versioned import VersionedTable
from tilth.sources.workbooks import read_sheets
from tilth.streaming.runner import AVAILABLE_NOW, Pace, run_stream

BYTE_ORDER_MARK = chr(0xFEFF)


def workbook_ingest(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Ingest the export sheets of all workbooks into ``out`` for cleaning, and return their non-empty cells.

    Each ingested row has its file name and row number, the export's columns, and ``other_cells`` for any extra columns
    added by an office. Unreadable files are listed in ``out/quarantine`` with a reason and don't fail the job.
    """
    # Parsing the workbooks is expensive, so materialise the result once for all outputs.
    sheets_df = materialize(
        read_sheets(read_table(spark, source, "export_workbooks"), EXPORT_SCHEMAS)
    )

    def build_landing_table(sheet: str) -> DataFrame:
        column_names = EXPORT_SCHEMAS[sheet].names
        schema_cols = [
            F.try_element_at("cells", F.lit(name)).alias(name) for name in column_names
        ]
        other_cells = F.map_filter(
            "cells", lambda name, _: ~name.isin(column_names)
        ).alias("other_cells")
        return sheets_df.filter(F.col("sheet_name") == sheet).select(
            "file_name", "row_no", *schema_cols, other_cells
        )

    datasets = {
        f"{sheet}.parquet": build_landing_table(sheet) for sheet in EXPORT_SCHEMAS
    }
    datasets["quarantine"] = sheets_df.select(
        "file_name", F.col("problem").alias("reason")
    ).dropna()
    write_datasets(spark, datasets, out or new_scratch_path(spark, "workbooks"))
    return sheets_df.select(
        "file_name",
        "sheet_name",
        "row_no",
        F.explode("cells").alias("column_name", "cell_text"),
    )


def _ingest_batch(
    lines_df: DataFrame,
    batch_id: str,
    landing_table: VersionedTable,
    quarantine_table: VersionedTable,
) -> None:
    """Append rows from files with a valid header and no malformed rows, and record the other files as quarantined."""
    header_checks = [
        F.ltrim(name, F.lit(BYTE_ORDER_MARK)).eqNullSafe(name)
        for name in landing_table.schema.names
    ]
    is_header = all_of([*header_checks, F.col("ragged").isNull()])
    # Each file is read in order by a single task, so these IDs increase within a file and are stable on recomputation.
    numbered_df = lines_df.withColumn("line_no", F.monotonically_increasing_id())
    rejection_rules = [
        (~F.min_by(is_header, "line_no"), "unexpected_header"),
        (F.count("ragged") > 0, "ragged_rows"),
    ]
    validation_df = numbered_df.groupBy("file").agg(
        F.min("line_no").alias("header_no"),
        first_match(rejection_rules).alias("reason"),
    )
    files_df = broadcast_if_small(validation_df)
    if landing_table.last_batch != batch_id:
        valid_df = numbered_df.join(files_df, "file").filter(
            F.col("reason").isNull() & (F.col("line_no") > F.col("header_no"))
        )
        landing_table.append(landing_table.draft(valid_df), batch_id)
    invalid_files_df = files_df.filter(F.col("reason").isNotNull())
    if quarantine_table.last_batch != batch_id and not invalid_files_df.isEmpty():
        quarantine_table.append(quarantine_table.draft(invalid_files_df), batch_id)


def ingest_csv_files(
    spark: SparkSession, source: str, out: str, pace: Pace = AVAILABLE_NOW
) -> dict[str, DataFrame]:
    """Ingest new CSV files as described in ``export_csv_landing``, and return each export's full landing table."""
    available_exports = list_names(spark, source)

    def ingest_export(export: str) -> DataFrame:
        landing_table = VersionedTable(
            spark, f"{out}/{export}/landed", EXPORT_SCHEMAS[export]
        )
        quarantine_table = VersionedTable(
            spark, f"{out}/{export}/set_aside", columns(file=STRING, reason=STRING)
        )
        if export in available_exports:
            # Read headers as data rows, because Spark's header validation would fail the stream on one bad file.
            reader = spark.readStream.options(**READ_OPTIONS, **pace.file_options)
            schema = columns(
                **dict.fromkeys([*landing_table.schema.names, "ragged"], STRING)
            )
            lines_df = reader.csv(
                f"{source}/{export}",
                schema,
                header=False,
                columnNameOfCorruptRecord="ragged",
            )
            lines_df = lines_df.withColumn("file", F.col("_metadata.file_path"))
            run_stream(
                lines_df,
                lambda batch_df, batch_id: _ingest_batch(
                    batch_df, batch_id, landing_table, quarantine_table
                ),
                f"{out}/{export}",
                pace,
            )
        return landing_table.read()

    return dict(
        zip(EXPORT_SCHEMAS, map_concurrently(spark, ingest_export, EXPORT_SCHEMAS))
    )


def export_csv_landing(
    spark: SparkSession, source: str, out: str | None = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append new CSV files in ``source/EXPORT`` to the ``out/EXPORT/landed`` table, and profile the landing tables.

    The streaming checkpoint tracks processed files, so each is ingested exactly once across runs and restarts. A file
    with an invalid header or malformed rows is skipped entirely, left in place, and recorded in the
    ``out/EXPORT/set_aside`` table.
    """
    return profile_text_columns(
        ingest_csv_files(spark, source, out or new_scratch_path(spark, "landing"), pace)
    )
