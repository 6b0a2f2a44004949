"""Readers for input tables and writers for results.

Every analysis takes a ``source``: a directory in which each table is ``NAME.parquet``, ``NAME.csv`` or a
directory ``NAME`` of CSV files, and in which ``export_workbooks`` may be a directory of XLSX files. A source can also
be a mapping from table name to DataFrame, so the same code can run against a catalog or any other input.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth.functions.columns import quoted
from tilth.model.calendar import CALENDAR, Calendar
from tilth.model.schemas import SCHEMAS, STAR_SCHEMAS
from tilth.session import map_concurrently
from tilth.sources.csv import read_csv, read_csv_text
from tilth.sources.files import exists
from tilth.sources.workbooks import read_workbook_files

Source = str | Mapping[str, DataFrame]


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def find_raw_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table's CSV or XLSX files, or None if the table is stored as Parquet or is missing."""
    if exists(spark, f"{folder}/{name}.parquet"):
        return None
    return next(
        (
            path
            for path in (f"{folder}/{name}.csv", f"{folder}/{name}")
            if exists(spark, path)
        ),
        None,
    )


def list_available_tables(
    spark: SparkSession, source: Source, names: Iterable[str]
) -> list[str]:
    """Return the given table names that exist in the source."""
    if isinstance(source, Mapping):
        return [name for name in names if name in source]
    return [
        name
        for name in names
        if exists(spark, f"{source}/{name}.parquet")
        or find_raw_path(spark, source, name)
    ]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared columns, in schema order. No file is opened until an action runs."""
    if isinstance(source, Mapping):
        return source[name].select(SCHEMAS[name].names)
    if path := find_raw_path(spark, source, name):
        return (
            read_workbook_files(spark, path)
            if name == "export_workbooks"
            else read_csv(spark, path, SCHEMAS[name])
        )
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def read_star_tables(
    spark: SparkSession,
    source: Source,
    names: Iterable[str] = tuple(STAR_SCHEMAS),
    calendar: Calendar = CALENDAR,
) -> dict[str, DataFrame]:
    """Read star schema tables into a dict keyed by name, deriving ``dim_date`` from the calendar."""
    return {
        name: (
            calendar.dimension(spark)
            if name == "dim_date"
            else read_table(spark, source, name)
        )
        for name in names
    }


def validate_schemas(spark: SparkSession, source: Source, names: Iterable[str]) -> None:
    """Raise a single ``SchemaError`` listing every missing table, missing column and type mismatch."""

    def get_actual_types(name: str) -> dict[str, str]:
        if isinstance(source, Mapping):
            return dict(source[name].dtypes)
        if path := find_raw_path(spark, source, name):
            # CSV is untyped, so only the header is checked here. Values are validated on read.
            header = read_csv_text(spark, path).columns
            return {
                field.name: field.dataType.simpleString()
                for field in SCHEMAS[name]
                if field.name in header
            }
        return dict(spark.read.parquet(f"{source}/{name}.parquet").dtypes)

    def find_errors(name: str) -> list[str]:
        if not list_available_tables(spark, source, [name]):
            return [f"{name} is missing"]
        actual = get_actual_types(name)
        return [
            f"{name}.{field.name} should be {field.dataType.simpleString()} but is {actual.get(field.name, 'missing')}"
            for field in SCHEMAS[name]
            if actual.get(field.name) != field.dataType.simpleString()
        ]

    errors = [
        error
        for table_errors in map_concurrently(spark, find_errors, names)
        for error in table_errors
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write a Parquet table and read it back. Overwriting also removes partitions that no longer have rows."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode=mode, partitionBy=partition_by
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def write_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent datasets concurrently, each to ``folder/NAME``, and read them back."""
    written = map_concurrently(
        spark, lambda name: write_parquet(datasets[name], f"{folder}/{name}"), datasets
    )
    return dict(zip(datasets, written))


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines, including null fields, and read it back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, evaluating it starts no Python worker."""
    records = F.array(
        *[F.struct(*map(F.lit, row)).cast(StructType.fromDDL(schema)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
