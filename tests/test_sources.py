"""Tests for file readers and writers. The edge-case strings and corrupt files here are synthetic."""

import html
import io
import math
import re
import zipfile
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, day, make_df, load, make_source_tables
from tilth.jobs.landing import workbook_ingest
from tilth.sources import csv, scratch
from tilth.sources.tables import (
    SchemaError,
    validate_schemas,
    literal_table,
    write_json,
    write_parquet,
)
from tilth.sources.versioned import VersionedTable, partition_by_month

CSV_EDGE_CASES = [
    "a,b",
    '"',
    '""',
    '"a"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    " a ",
    "\t",
]
CSV_EDGE_CASES += ["", None, "None", "N/A", "#x", "জমি🌾"]


def test_csv_round_trip_is_lossless(spark, out):
    rows = [
        (text, n, 1e-7 * n, "0.10", "2025-01-31", n % 2 == 0, text)
        for n, text in enumerate(CSV_EDGE_CASES)
    ]
    df = make_df(
        spark,
        "a string, n long, x double, m decimal(18,2), d date, f boolean, z string",
        [*rows, [None] * 7],
    )
    csv.write_csv(df, out)
    assert_rows_equal(csv.read_csv(spark, out, df.schema), df)
    assert_rows_equal(
        csv.read_csv_text(spark, out).select("a", "z"), df.select("a", "z")
    )


def test_csv_writes_nan_as_empty_field(spark, out):
    csv.write_csv(
        make_df(spark, "a string, x double, b string", [("", math.nan, None)]).coalesce(
            1
        ),
        out,
    )
    assert [path.read_text() for path in Path(out).glob("*.csv")] == ['a,x,b\n"",,\n']


@pytest.mark.parametrize(
    "content",
    [
        "m,n,d\n1,1,2025-01-01\n",
        "n,m\n1,1\n",
        "n,m,d\n1,1\n",
        "n,m,d\n1,1,2025-01-01,surplus\n",
        "n,m,d\nN/A,1,2025-01-01\n",
        'n,m,d\n1,"1,5",2025-01-01\n',
        "n,m,d\n1,1.005,2025-01-01\n",
        "n,m,d\n1,1,2025-02-30\n",
    ],
)
def test_typed_csv_rejects_schema_mismatches(spark, tmp_path, content):
    schema = StructType.fromDDL("n long, m decimal(18,2), d date")
    (tmp_path / "good.csv").write_text("n,m,d\r\n1,1.500,2025-01-01\r\n")
    assert len(csv.read_csv(spark, str(tmp_path), schema).collect()) == 1
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="bad.csv|is no decimal"):
        csv.read_csv(spark, str(tmp_path), schema).collect()


def test_typed_csv_parses_common_double_formats(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("x\n1.0E-7\n-.5\n7\n-Infinity\nNaN\n")
    df = csv.read_csv(spark, str(tmp_path), StructType.fromDDL("x double"))
    assert_rows_equal(df, [(1e-7,), (-0.5,), (7.0,), (-math.inf,), (None,)])


def test_csv_schema_inference_scans_all_values_in_all_files(spark, tmp_path):
    header = "flag,n,big,x,d,suffixed,padded,blank,a.b\n"
    (tmp_path / "1.csv").write_text(f"{header}TRUE,+1,1,1,04/03/2025,1,1,1,\n")
    (tmp_path / "2.csv").write_text(
        f'{header}false,,{2**63},-1.5e3,2025-03-05,2.5d, 2,"",\n'
    )
    df = csv.read_csv_inferred(spark, str(tmp_path), ["d", "absent"])
    assert [dtype for _, dtype in df.dtypes] == [
        "boolean",
        "bigint",
        "double",
        "double",
        "date",
        *["string"] * 4,
    ]
    first_row = (True, 1, 1.0, 1.0, day("2025-03-04"), "1", "1", "1", None)
    assert_rows_equal(
        df,
        [
            first_row,
            (False, None, 2.0**63, -1500.0, day("2025-03-05"), "2.5d", " 2", "", None),
        ],
    )


def test_csv_schema_inference_handles_mixed_edge_case_and_missing_values(
    spark, tmp_path
):
    pairs_by_type = {
        "boolean": [("tRuE", "FALSE"), ("", "true")],
        "bigint": [(f"{2**63 - 1}", f"{-(2**63)}"), ("0" * 30 + "7", "-0"), ("", "1")],
        "double": [
            ("1", "1e5"),
            ("1", f"{-(2**63) - 1}"),
            ("+Infinity", "-Infinity"),
            ("1e99999999999", "1.0"),
        ],
        "string": [
            ("true", "1"),
            ("1.5", "false"),
            ("true", "yes"),
            ("1", "NaN"),
            ("1.", ".5"),
            ("১", "1"),
            ("", ""),
        ],
    }
    columns = [pair for pairs in pairs_by_type.values() for pair in pairs]
    header = ",".join(f"c{index}" for index in range(len(columns)))
    for index, row in enumerate(zip(*columns)):
        (tmp_path / f"{index}.csv").write_text(
            "\n".join([header, ",".join(row), ",".join(row)]), "utf-8"
        )
    df = csv.read_csv_inferred(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        dtype for dtype, pairs in pairs_by_type.items() for _ in pairs
    ]
    assert len(df.collect()) == 4


def test_csv_schema_inference_does_not_cast_to_double(spark, tmp_path, monkeypatch):
    plans, dataframe_cls = [], type(spark.range(1))
    original_first = dataframe_cls.first

    def spy_first(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_first(df)

    monkeypatch.setattr(dataframe_cls, "first", spy_first)
    (tmp_path / "rows.csv").write_text("x\n2.5\n")
    assert csv.read_csv_inferred(spark, str(tmp_path)).dtypes == [("x", "double")]
    [plan] = plans
    assert "as double" not in plan


def test_json_keeps_null_fields(spark, out):
    write_json(literal_table(spark, [(1, None)], "a long, b double"), out)
    assert [path.read_text() for path in Path(out).glob("*.json")] == [
        '{"a":1,"b":null}\n'
    ]


def test_partitioned_write_removes_stale_partitions(spark, out):
    write_parquet(
        make_df(spark, "m string, n long", [("2025-01", 1), ("2025-02", 2)]), out, "m"
    )
    rows = [("2025-02", 3), (None, 4)]
    assert_rows_equal(
        write_parquet(make_df(spark, "m string, n long", rows), out, "m"), rows
    )


def test_schema_validation_reports_all_errors(spark):
    products_df = make_source_tables(spark)["dim_product"]
    source = {
        "dim_product": products_df.drop("category").withColumn(
            "unit_price_bdt", products_df.product_id
        )
    }
    with pytest.raises(
        SchemaError,
        match="category should be string but is missing.*should be bigint but is string",
    ):
        validate_schemas(spark, source, source)


def test_scratch_uses_configured_checkpoint_dir(spark):
    [file, *_] = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)


def test_versioned_table_changes_only_on_commit(spark, out):
    initial_df = make_df(
        spark, "n long, date date", [(1, "2025-01-05"), (2, "2025-02-05"), (3, None)]
    )
    table = VersionedTable(spark, out, initial_df.schema, partition_by_month())
    table.replace(table.draft(initial_df))
    snapshot_df = table.read()
    undated_folders = table.folders(["undated"])

    draft = table.draft(make_df(spark, "n long, date date", [(4, "2025-02-06")]))
    assert_rows_equal(VersionedTable(spark, out).read(), initial_df)
    table.replace(draft, ["2025-01", "2025-02"])
    assert_rows_equal(VersionedTable(spark, out).read().select("n"), [(3,), (4,)])
    assert table.folders(["undated"]) == undated_folders
    assert_rows_equal(snapshot_df, initial_df)


def test_compaction_preserves_rows_and_batch_id_and_retires_old_folders(spark, out):
    df = make_df(spark, "n long, date date", [(1, "2025-01-05"), (2, "2025-02-05")])
    table = VersionedTable(spark, out, df.schema, partition_by_month())
    for batch_id in ("first", "second"):
        table.append(table.draft(df), batch_id)
    old_folders = sorted(table.folders())
    table.compact(max_folders=1)
    table.draft(df)
    assert_rows_equal(table.read(), df.union(df))
    assert (
        table.last_batch,
        len(table.folders(["2025-01"])),
        table.retired_folders(),
    ) == ("second", 1, old_folders)


def test_compaction_does_not_rewrite_large_old_folder(spark, out):
    table = VersionedTable(spark, out, spark.range(1).schema)
    table.append(table.draft(spark.range(100_000)))
    [large_folder] = table.folders()
    for _ in range(6):
        table.append(table.draft(spark.range(1, numPartitions=1)))
        table.compact(max_folders=3)
        assert len(table.folders()) <= 3
    assert (table.folders()[0], table.read().count()) == (large_folder, 100_006)
    with pytest.raises(SchemaError, match="other columns"):
        VersionedTable(spark, out, StructType.fromDDL("id long, added long")).read()


def test_workspace_cleans_up_only_its_own_files(spark):
    external_df = scratch.materialize(spark.range(3))
    with scratch.workspace(spark) as folder:
        assert scratch.materialize(external_df, folder).count() == 3
    assert not Path(folder).exists() and external_df.count() == 3


def test_versioned_table_rejects_concurrent_writer(spark, out):
    df = spark.range(2)
    writer_a = VersionedTable(spark, out, df.schema)
    writer_b = VersionedTable(spark, out, df.schema)
    writer_a.append(writer_a.draft(df))
    with pytest.raises(FileExistsError):
        writer_b.append(writer_b.draft(df))


def build_workbook(
    sheets: dict[str, str], shared_strings: str = "", settings: str = ""
) -> bytes:
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for n, name in enumerate(sheets)
    )
    targets = [
        (f"s{n}", "worksheet", f"/xl/worksheets/w{n}.xml") for n in range(len(sheets))
    ]
    targets += [
        ("t", "sharedStrings", "sharedStrings.xml"),
        ("u", "styles", "styles.xml"),
    ]
    rels_xml = "".join(
        f'<Relationship Id="{i}" Type="{rels_ns}/{rel_type}" Target="{path}"/>'
        for i, rel_type, path in targets
    )
    formats = '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    formats += '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    parts = {
        "workbook.xml": f'<workbook {xmlns} xmlns:r="{rels_ns}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "sharedStrings.xml": f"<sst {xmlns}>{shared_strings}</sst>",
        "styles.xml": f"<styleSheet {xmlns}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
    }
    for n, rows in enumerate(sheets.values()):
        parts[f"worksheets/w{n}.xml"] = (
            f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def make_inline_string_cell(address: str, text: str) -> str:
    return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'


def test_workbook_ingest_reads_cells_as_text_and_quarantines_corrupt_files(
    spark, tmp_path, out
):
    column_names = {"A1": "date", "C1": "quantity", "D1": "date", "AB1": "memo"}
    header = (
        '<row r="1">'
        + "".join(make_inline_string_cell(*cell) for cell in column_names.items())
        + "</row>"
    )
    rows = [
        f'<row r="2"><c r="A2" s="1"><v>45720</v></c>{make_inline_string_cell("B2", "unnamed")}<c r="C2"><v>2.50</v></c></row>',
        f'<row r="3">{make_inline_string_cell("A3", "")}{make_inline_string_cell("D3", "second date column")}</row>',
        f'<row r="5"><c r="A5" s="2"><v>45720.75</v></c>{make_inline_string_cell("C5", "N/A")}<c r="AB5" t="s"><v>0</v></c></row>',
        '<row><c t="e"><v>#REF!</v></c><c/><c s="3"><v>7</v></c></row>',
    ]
    rich_text = (
        "<si><r><t> ধান </t></r><r><t>a_x000D_b</t></r><rPh><t>hint</t></rPh></si>"
    )
    valid_workbook = build_workbook(
        {"notes": header + rows[0], "sales_export": header + "".join(rows)}, rich_text
    )
    files = {
        "good": valid_workbook,
        "mac": build_workbook(
            {"sales_export": header + rows[0]}, settings='<workbookPr date1904="1"/>'
        ),
        "headless": build_workbook({"sales_export": rows[0]}),
        "cut": valid_workbook[: len(valid_workbook) // 2],
        "torn": build_workbook(
            {"sales_export": header + rows[0], "customers_export": "<row>"}
        ),
    }
    (tmp_path / "export_workbooks").mkdir()
    for name, content in files.items():
        (tmp_path / "export_workbooks" / f"{name}.xlsx").write_bytes(content)

    cells = workbook_ingest(spark, str(tmp_path), out).collect()
    assert {row.sheet_name for row in cells} == {"sales_export"}
    assert_rows_equal(
        [(Path(row.file_name).stem, *row[2:]) for row in cells],
        [
            *[
                ("good", 2, "date", "2025-03-04"),
                ("good", 2, "quantity", "2.50"),
                ("good", 5, "date", "2025-03-04"),
            ],
            *[
                ("good", 5, "quantity", "N/A"),
                ("good", 5, "memo", " ধান a\rb"),
                ("good", 6, "date", "#REF!"),
            ],
            *[
                ("good", 6, "quantity", "7"),
                ("mac", 2, "date", "2029-03-05"),
                ("mac", 2, "quantity", "2.50"),
            ],
        ],
    )
    ingested_df = spark.read.parquet(f"{out}/sales_export.parquet")
    assert ingested_df.count() == 4
    fifth_row_df = ingested_df.filter("row_no = 5").select(
        "order_id", "quantity", "other_cells.memo"
    )
    assert_rows_equal(fifth_row_df, [(None, "N/A", " ধান a\rb")])
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    reasons = {Path(name).stem: reason.split(":")[0] for name, reason in quarantined}
    assert reasons == {"cut": "BadZipFile", "torn": "ParseError"}


def extract_cells_with_regex(content: bytes):
    """Yield the cells of a sample workbook's export sheets, using regular expressions instead of an XML parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    shared_strings = re.findall(
        r"<t[^>]*>([^<]*)</t>", parts.get("sharedStrings.xml", "")
    )
    targets = dict(
        re.findall(r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"])
    )
    for sheet, rel_id in re.findall(
        r'name="(\w+_export)"[^>]*r:id="(\w+)"', parts["workbook.xml"]
    ):
        column_names = {}
        cells = re.findall(
            r'<c r="(\D+)(\d+)"([^>]*)>(?:<[^/][^>]*>)+([^<]*)', parts[targets[rel_id]]
        )
        for column, row, attrs, raw_value in cells:
            text = html.unescape(
                shared_strings[int(raw_value)] if 't="s"' in attrs else raw_value
            )
            text = (
                str(day("1899-12-30") + timedelta(int(raw_value)))
                if 's="1"' in attrs
                else text
            )
            if row == "1":
                column_names[column] = text
            elif text and column in column_names:
                yield sheet, int(row), column_names[column], text


def test_workbook_ingest_loads_every_cell_of_sample_workbooks(spark, medium, out):
    files = load(medium, "export_workbooks")
    valid_files = [
        file for file in files if zipfile.is_zipfile(io.BytesIO(file["content"]))
    ]
    expected = [
        (file["file_name"], *cell)
        for file in valid_files
        for cell in extract_cells_with_regex(file["content"])
    ]
    assert_rows_equal(workbook_ingest(spark, medium, out), expected)
    assert (
        spark.read.parquet(f"{out}/quarantine").count()
        == len(files) - len(valid_files)
        > 0
    )
    validate_schemas(
        spark, out, ["web_traffic_export", "sales_export", "customers_export"]
    )


def test_workbook_ingest_returns_no_rows_for_empty_input(spark, empty):
    assert workbook_ingest(spark, empty).collect() == []
