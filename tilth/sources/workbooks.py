"""Parallel reader for XLSX workbooks that returns every cell as a string.

A workbook is a zip archive and is not splittable, so Spark distributes whole files across tasks.
"""

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Collection, Iterator
from datetime import date, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROW_SCHEMA = "file_name string, sheet_name string, row_no int, cells map<string,string>, problem string"
ROWS_PER_BATCH = 10_000

# IDs of the built-in ECMA-376 number formats that display a date.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string element, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    ]
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


class _Workbook:
    """Minimal XLSX parser that loads only the parts needed to convert cells to strings."""

    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._part("xl/workbook.xml")
        rels = self._part("xl/_rels/workbook.xml.rels")
        paths_by_id = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in rels
        }
        paths_by_type = {
            posixpath.basename(rel.get("Type")): paths_by_id[rel.get("Id")]
            for rel in rels
        }
        self.sheets = {
            sheet.get("name"): paths_by_id[rel_id]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self.strings = [
            _extract_text(item)
            for item in self._part(paths_by_type.get("sharedStrings")).iterfind("{*}si")
        ]

        styles = self._part(paths_by_type.get("styles"))
        date_formats = _DATE_FORMAT_IDS | {
            custom_format.get("numFmtId")
            for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "[dy]",
                _FORMAT_LITERALS.sub("", custom_format.get("formatCode")),
                re.IGNORECASE,
            )
        }
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        self.date_styles = {
            str(index)
            for index, style in cell_styles
            if style.get("numFmtId") in date_formats
        }
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self.day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

    def _part(self, path: str | None) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(path) if path else "<none/>")

    def _cell_text(self, cell: ElementTree.Element, namespace: str) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        value = cell.findtext(f"{namespace}v", "")
        if value and cell_type == "s":
            return self.strings[int(value)]
        if value and cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if value and cell_type == "n" and cell.get("s", "0") in self.date_styles:
            try:
                return (self.day_zero + timedelta(days=float(value))).isoformat()
            except OverflowError:
                return value
        return value

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[str, str]]]:
        """Yield the row number and non-empty cells, keyed by column name, of each non-empty row below the header."""
        header: dict[int, str] = {}
        row_no = 0
        for _, row in ElementTree.iterparse(self.archive.open(self.sheets[sheet_name])):
            if not row.tag.endswith("}row"):
                continue
            row_no = int(row.get("r", row_no + 1))
            namespace = row.tag.removesuffix("row")
            values, col_no = {}, 0
            for cell in row:
                col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
                values[col_no] = self._cell_text(cell, namespace)
            row.clear()
            if row_no == 1:
                first_col_by_name = {
                    name: col_no
                    for col_no, name in sorted(values.items(), reverse=True)
                    if name
                }
                header = {col_no: name for name, col_no in first_col_by_name.items()}
            elif cells := {
                header[col_no]: text
                for col_no, text in values.items()
                if text and col_no in header
            }:
                yield row_no, cells


def _parse_workbook(
    file_name: str, content: bytes, sheet_names: Collection[str]
) -> list[tuple]:
    # Catch broadly: a corrupt file can fail in the zip, compression or XML layer, each with its own exception types.
    try:
        book = _Workbook(content)
        return [
            (file_name, name, *row, None)
            for name in sheet_names
            if name in book.sheets
            for row in book.rows(name)
        ]
    except MemoryError:
        raise
    except Exception as error:
        return [(file_name, None, None, None, f"{type(error).__name__}: {error}")]


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the XLSX files in a folder into ``file_name`` and ``content`` columns."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("file_name"), "content")


def read_sheets(files: DataFrame, sheet_names: Collection[str]) -> DataFrame:
    """Return one row per non-empty data row of the given sheets, with ``cells`` keyed by the header in row 1.

    Numbers keep their stored digits and dates are formatted as ``yyyy-MM-dd``. An unreadable file produces a single
    row with the error in ``problem`` and no cells.
    """
    schema = StructType.fromDDL(SHEET_ROW_SCHEMA)
    row_type = pa.struct(list(to_arrow_schema(schema)))
    selected_sheets = list(sheet_names)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                rows += _parse_workbook(
                    file_name.as_py(), content.as_py(), selected_sheets
                )
                if len(rows) >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows = []
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    # Parsing a file costs far more than shuffling it, so repartition evenly regardless of the input layout.
    num_partitions = max(
        files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism
    )
    return files.repartition(num_partitions, "file_name").mapInArrow(
        parse_batches, schema
    )
