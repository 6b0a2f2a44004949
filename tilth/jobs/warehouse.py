"""Jobs that load the star schema into catalog tables and run the analysts' SQL script against them."""

import re
from collections.abc import Sequence
from importlib import resources
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tilth.cleaning.profiling import profile_nulls
from tilth.functions.columns import quoted
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.schemas import GAP_LOG, SCHEMAS, STAR_SCHEMAS, STORED_STAR_TABLES
from tilth.operators.rows import union_by_name
from tilth.session import map_concurrently
from tilth.sources.catalog import create_database, register_external_table
from tilth.sources.csv import read_csv_inferred, require_headers
from tilth.sources.files import list_names
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import (
    Source,
    list_available_tables,
    find_raw_path,
    read_star_tables,
    read_table,
    write_parquet,
)
from tilth.sources.versioned import StagedWrite, VersionedTable

DATABASE = "star"


class LoadError(RuntimeError):
    """Raised when a table cannot be loaded. Its previous version remains in place."""


class StatementError(RuntimeError):
    """Raised when a statement in a SQL script fails."""


def _register_table(
    table: VersionedTable, name: str, redefine: bool = False
) -> DataFrame:
    [location] = table.folders()
    return register_external_table(table.spark, name, location, table.schema, redefine)


def _stage_csv(table: VersionedTable, df: DataFrame, path: str) -> StagedWrite:
    """Stage the rows read from the CSV files at ``path``, and validate that every file has a header.

    The write records which files produced rows. Their headers were validated during the scan, so only the remaining
    files are read again.
    """
    observation = Observation()
    file_col = f"file_{uuid4().hex}"
    staged = table.draft(
        df.withColumn(file_col, F.input_file_name()).observe(
            observation, F.collect_set(file_col).alias("files")
        )
    )
    # Without an explicit schema, even a whitespace-only line is accepted as a header.
    has_column_names = any(name.strip() for name in df.columns)
    require_headers(
        table.spark,
        path,
        known_good=observation.get["files"] if has_column_names else (),
    )
    return staged


def attach_warehouse(
    spark: SparkSession, path: str, database: str = DATABASE
) -> dict[str, DataFrame]:
    """Register the tables that ``warehouse_load`` wrote to ``path``, for a session whose catalog lacks them."""
    create_database(spark, database, path)
    table_names = [*STAR_SCHEMAS, *list_available_tables(spark, path, [GAP_LOG])]
    return {
        name: _register_table(
            VersionedTable(spark, f"{path}/{name}"), f"{database}.{name}"
        )
        for name in table_names
    }


def warehouse_load(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Load a published star schema, including ``dim_date``, into ``database.TABLE`` tables and profile their columns.

    Each table is staged alongside its previous version before the catalog entry is switched. An invalid or missing
    header, an empty directory or a malformed value therefore raises ``LoadError`` and leaves that table unchanged.
    To truncate a table, provide a header-only file.
    """
    out = out or new_scratch_path(spark, "warehouse")
    create_database(spark, database, out)

    def load_table(name: str) -> DataFrame:
        table = VersionedTable(spark, f"{out}/{name}", SCHEMAS[name])
        try:
            df = read_table(spark, source, name)
            path = (
                find_raw_path(spark, source, name) if isinstance(source, str) else None
            )
            staged = _stage_csv(table, df, path) if path else table.draft(df)
        except Exception as error:
            raise LoadError(f"{name} could not be loaded") from error
        table.replace(staged)
        return _register_table(table, f"{database}.{name}")

    table_names = [*STAR_SCHEMAS, *list_available_tables(spark, source, [GAP_LOG])]
    return profile_nulls(
        dict(zip(table_names, map_concurrently(spark, load_table, table_names)))
    )


def inferred_csv_load(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    database: str = "inferred",
    date_columns: Sequence[str] = ("date", "signup_date"),
) -> DataFrame:
    """Load CSV files into ``database.TABLE`` tables using schema inference, and profile their columns.

    Each file ``NAME.csv`` or directory ``NAME`` in ``source`` is a table whose schema is inferred from all rows. As in
    ``warehouse_load``, an unreadable table raises ``LoadError`` and keeps its previous version.
    """
    out = out or new_scratch_path(spark, "inferred")
    entries = {entry.removesuffix(".csv"): entry for entry in list_names(spark, source)}
    if not (table_names := [name for name in entries if "." not in name]):
        raise LoadError(f"there are no CSV tables in {source}")
    create_database(spark, database, out)

    def load_table(name: str) -> DataFrame:
        try:
            df = read_csv_inferred(spark, f"{source}/{entries[name]}", date_columns)
            table = VersionedTable(spark, f"{out}/{name}", df.schema)
            staged = _stage_csv(table, df, f"{source}/{entries[name]}")
        except Exception as error:
            raise LoadError(f"{name} could not be loaded") from error
        table.replace(staged)
        return _register_table(table, f"{database}.{quoted(name)}", redefine=True)

    return profile_nulls(
        dict(zip(table_names, map_concurrently(spark, load_table, table_names))),
        extremes=True,
    )


def parse_named_statements(script: str) -> dict[str, str]:
    """Parse a SQL script into statements keyed by name, in order. Each starts with a ``-- name: NAME`` line."""
    _, *parts = re.split(r"^-- name: (\w+)\s*$", script, flags=re.MULTILINE)
    statements = dict(zip(parts[::2], parts[1::2]))
    if not statements or 2 * len(statements) != len(parts):
        raise ValueError(
            "a script needs statements, each under a '-- name: NAME' line with a name of its own"
        )
    return statements


def analyst_sql_run(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    script: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Run a SQL script, by default the ten standard analyses, and write each result to ``out/NAME``.

    The source's star schema tables and ``dim_date`` are registered as temporary views with the same names. A failing
    statement aborts the run with a ``StatementError`` that identifies it.
    """
    out = out or new_scratch_path(spark, "analyses")
    statements = parse_named_statements(
        script or (resources.files(__package__) / "analyses.sql").read_text("utf-8")
    )
    table_names = [
        "dim_date",
        *list_available_tables(spark, source, [*STORED_STAR_TABLES, GAP_LOG]),
    ]
    for name, df in read_star_tables(spark, source, table_names, calendar).items():
        df.createOrReplaceTempView(name)

    summary_dfs = []
    for statement_no, (name, statement) in enumerate(statements.items(), 1):
        try:
            result_df = write_parquet(spark.sql(statement), f"{out}/{name}")
        except Exception as error:
            raise StatementError(f"statement {statement_no}, {name}, failed") from error
        summary_dfs.append(
            result_df.agg(
                F.lit(statement_no).alias("statement_no"),
                F.lit(name).alias("analysis"),
                F.count("*").alias("result_rows"),
                F.lit(len(result_df.columns)).alias("result_columns"),
            )
        )
    return union_by_name(summary_dfs)
