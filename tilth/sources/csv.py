"""CSV I/O that round-trips commas, quotes, backslashes, line breaks, surrounding spaces, and null versus ``""``.

Fields may span multiple lines, so files are not splittable. The writer therefore keeps files small, and reads are
parallelized across files.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from tilth.functions.columns import first_match, quoted
from tilth.functions.parsing import NUMBER_PATTERN, is_full_match, parse_mixed_date
from tilth.operators.rows import nan_to_null

ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}

# Spark reads an unquoted empty field as ``nullValue`` and then nulls every field equal to it. With the default, quoted
# empty strings would become null too. Unicode noncharacters are a safe sentinel, as they never occur in exchanged text.
READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": chr(0xFDD0) + chr(0xFDD1)}

_EXPONENT = r"(?:[eE][+-]?[0-9]+)?"
_DOUBLE = (
    rf"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+){_EXPONENT}|(?i:inf|infinity))|(?i:nan)"
)

# Candidate types for schema inference, in order of preference, each with the regex that its values must match.
_INFERABLE_TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "bigint": "[+-]?[0-9]+",
    "double": f"{NUMBER_PATTERN}{_EXPONENT}|[+-]?Infinity",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with headers. Null and NaN are written as empty fields, and empty strings as ``""``."""
    writer = nan_to_null(df).write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(
        path, mode=mode, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def _parse_exact_number(field: StructField) -> Column:
    text, dtype = F.col(field.name), field.dataType
    pattern = (
        _DOUBLE
        if isinstance(dtype, DoubleType)
        else rf"[+-]?[0-9]+(?:\.[0-9]{{0,{dtype.scale}}}0*)?"
    )
    error = F.raise_error(
        F.concat(F.lit(f"{field.name} is no {dtype.simpleString()}: "), text)
    )
    return F.when(
        text.isNotNull(),
        F.coalesce(F.when(is_full_match(text, pattern), text.try_cast(dtype)), error),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema. A header mismatch, malformed row or invalid value fails the action."""
    # Spark's parsers drop commas and excess decimal places from decimals, and accept ``2.5d`` or ``0x1p3`` as doubles.
    # Read these columns as strings and validate them explicitly.
    strict_fields = [
        field
        for field in schema
        if isinstance(field.dataType, DecimalType | DoubleType)
    ]
    read_fields = [
        StructField(field.name, StringType()) if field in strict_fields else field
        for field in schema
    ]
    reader = spark.read.options(**READ_OPTIONS, enableDateTimeParsingFallback=False)
    df = reader.csv(path, StructType(read_fields), mode="FAILFAST", enforceSchema=False)
    return nan_to_null(
        df.withColumns(
            {field.name: _parse_exact_number(field) for field in strict_fields}
        )
    )


def require_headers(
    spark: SparkSession, path: str, known_good: Iterable[str] = ()
) -> None:
    """Raise ``ValueError`` if there are no files or any file is blank. Spark would read either as an empty table.

    Files listed in ``known_good``, in ``input_file_name`` format, are skipped without being opened.
    """
    lines = spark.read.text(path)
    files = set(lines.inputFiles())
    if unverified := files - set(known_good):
        # Filtering on the file name lets Spark prune the other files from the scan.
        to_check = lines.filter(
            F.col("_metadata.file_name").isin(
                [file.rpartition("/")[2] for file in unverified]
            )
        )
        non_blank_files = (
            to_check.filter(F.trim("value") != "")
            .select(F.input_file_name())
            .distinct()
        )
        unverified -= {file for (file,) in non_blank_files.collect()}
    if unverified or not files:
        raise ValueError(
            f"only {len(files - unverified)} of the {len(files)} files in {path} have a header"
        )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as raw strings, taking column names from the header. A malformed row fails the action."""
    return spark.read.options(**READ_OPTIONS).csv(
        path, mode="FAILFAST", enforceSchema=False
    )


def _infer_column_type(col: Column) -> Column:
    """Return an aggregate expression for the first inferable type matching all values of a column, or ``string``.

    Each value is classified once, usually with a single regex. A value that matches the double or boolean pattern
    always casts successfully, so only integers need a ``try_cast`` check, as they may overflow.
    """
    bigint, double, boolean, string = range(4)
    is_bigint = (
        ~col.contains(".")
        & is_full_match(col, _INFERABLE_TYPE_PATTERNS["bigint"])
        & col.try_cast("bigint").isNotNull()
    )
    type_rank = (
        F.when(
            is_full_match(col, _INFERABLE_TYPE_PATTERNS["double"]),
            F.when(is_bigint, bigint).otherwise(double),
        )
        .when(
            (F.octet_length(col) <= len("false"))
            & is_full_match(col, _INFERABLE_TYPE_PATTERNS["boolean"]),
            boolean,
        )
        .when(col.isNotNull(), string)
    )
    low, high = F.min(type_rank), F.max(type_rank)
    cases = [
        ((low == boolean) & (high == boolean), "boolean"),
        (high == bigint, "bigint"),
        (high == double, "double"),
    ]
    return first_match(cases, "string")


def read_csv_inferred(
    spark: SparkSession, path: str, date_columns: Iterable[str] = ()
) -> DataFrame:
    """Read CSV, inferring each column as the first of boolean, bigint and double that fits all values in all files.

    Other columns, including all-null ones, remain strings. Columns in ``date_columns`` are parsed as dates in either
    export format, and unparseable values become null.
    """
    df = read_csv_text(spark, path)
    date_names = set(date_columns)
    columns = {name: F.col(quoted(name)) for name in df.columns}
    type_exprs = [_infer_column_type(col) for col in columns.values()]
    typed_columns = [
        (parse_mixed_date(col) if name in date_names else col.cast(dtype)).alias(name)
        for (name, col), dtype in zip(columns.items(), df.agg(*type_exprs).first())
    ]
    return df.select(typed_columns)
