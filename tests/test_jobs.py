"""What the batch jobs store, and how they behave when run again or cut short. Bad files are made up for the tests."""

import gzip
import json
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    backdate_file,
    get_bytes_read,
    run_sql,
    make_source_tables,
)
from tilth.cleaning.exports import clean_sales_export
from tilth.cleaning.rehearsal import rehearsal_exports_publish
from tilth.cli import COMMANDS
from tilth.jobs import (
    bi_model,
    expected_sql,
    intake,
    publishing,
    refresh,
    upserts,
    warehouse,
)
from tilth.jobs.incremental import telemetry_incremental_refresh
from tilth.jobs.landing import export_csv_landing, workbook_ingest
from tilth.jobs.reconciliation import kpi_reconciliation
from tilth.measures import expected_sql as measures_sql
from tilth.model.calendar import CALENDAR
from tilth.model.schemas import EXPORT_SCHEMAS, GAP_LOG, SCHEMAS, STORED_STAR_TABLES
from tilth.operators.merge import KeyViolation
from tilth.operators.rows import nan_to_null
from tilth.plans import expected_sql as plans_sql
from tilth.sources.csv import read_csv, write_csv
from tilth.sources.tables import (
    SchemaError,
    validate_schemas,
    read_star_tables,
    read_table,
)
from tilth.sources.versioned import VersionedTable


def read_versioned_table(spark, path):
    return VersionedTable(spark, path).read()


def get_expected_sql(analysis):
    return getattr(plans_sql, f"{analysis.upper()}_SQL")


def read_json_output(folder):
    [line] = [
        line
        for path in Path(folder).glob("*.json")
        for line in path.read_text().splitlines()
    ]
    return json.loads(line)


def test_the_star_survives_csv_and_the_warehouse_and_a_failed_load(
    spark, rough, tmp_path, out
):
    delivered = str(tmp_path / "csv")
    publishing.star_csv_publish(spark, rough, delivered)
    first = warehouse.warehouse_load(spark, delivered, out, "loads").collect()
    assert_rows_equal(warehouse.warehouse_load(spark, delivered, out, "loads"), first)
    for name, rows in read_star_tables(spark, rough).items():
        assert_rows_equal(spark.sql(f"SELECT * FROM loads.{name}"), nan_to_null(rows))

    bad = "product_id,device_model,category,unit_price_bdt,sensors_included\nP,M,Top,cheap,ph\n"
    Path(delivered, "dim_product", "late.csv").write_text(bad)
    with pytest.raises(warehouse.LoadError, match="dim_product"):
        warehouse.warehouse_load(spark, delivered, out, "loads")
    assert_rows_equal(
        spark.table("loads.dim_product"), read_table(spark, rough, "dim_product")
    )
    assert (
        warehouse.attach_warehouse(spark, out, "elsewhere")["dim_product"].count() == 6
    )


def test_a_bad_delivery_leaves_the_loaded_table_in_place(spark, tmp_path, out):
    header = ",".join(SCHEMAS["dim_division"].names)

    def load(case, *contents):
        delivery = tmp_path / case
        (delivery / "dim_division").mkdir(parents=True)
        for name in {"dim_date", *STORED_STAR_TABLES} - {"dim_division"}:
            pq.write_table(make_arrow_table(name, "", []), delivery / f"{name}.parquet")
        for number, content in enumerate(contents):
            (delivery / "dim_division" / f"{number}.csv").write_text(content)
        warehouse.warehouse_load(spark, str(delivery), out, "guarded")
        return spark.table("guarded.dim_division").select("latitude")

    good = f"{header}\nn,North,2.5,1.0E-3,High,1\n"
    assert_rows_equal(load("good", good), [(2.5,)])
    bad = {
        "no_file": [],
        "zero_bytes": [""],
        "one_blank": [good, "\r\n"],
        "suffix": [good.replace("2.5", "2.5d")],
    }
    for case, contents in bad.items():
        with pytest.raises(warehouse.LoadError, match="dim_division"):
            load(case, *contents)
        assert spark.table("guarded.dim_division").count() == 1
    assert_rows_equal(load("header_only", header), [])


def test_an_inferred_table_is_replaced_with_its_new_types(spark, tmp_path, out):
    def load(content):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / "plots.csv").write_text(content)
        return warehouse.inferred_csv_load(
            spark, str(tmp_path / "in"), out, "found"
        ).drop("table_name")

    for _ in range(2):
        profile = load("acres,date\n3,2025-01-01\n-2,\n")
        assert_rows_equal(
            profile,
            [
                ("acres", 1, "bigint", 2, 0, -2.0, 3.0),
                ("date", 2, "date", 2, 1, None, None),
            ],
        )
    load("acres\n2.5\n")
    with pytest.raises(warehouse.LoadError, match="plots"):
        load("acres\n1,2\n")
    assert_rows_equal(spark.sql("SELECT * FROM found.plots"), [(2.5,)])


@pytest.mark.parametrize(
    ("load", "passes"),
    [(warehouse.warehouse_load, 1), (warehouse.inferred_csv_load, 2)],
)
def test_a_load_checks_headers_without_a_pass_of_its_own(
    spark, tmp_path, out, load, passes
):
    folder = tmp_path / "new star" / "dim_district"
    header = ",".join(SCHEMAS["dim_district"].names)
    folder.mkdir(parents=True)
    for name in {"dim_date", *STORED_STAR_TABLES} - {"dim_district"}:
        pq.write_table(
            make_arrow_table(name, "", []), folder.parent / f"{name}.parquet"
        )
    size = (folder / "100% full.csv").write_text(
        f"{header}\n" + 'd1,"Upper\nVale",,""\n,,,\n' * 50_000
    )
    (folder / "0% full.csv").write_text(header)

    before = get_bytes_read(spark)
    load(spark, str(folder.parent), out, load.__name__)
    assert round((get_bytes_read(spark) - before) / size) == passes
    loaded = spark.table(f"{load.__name__}.dim_district")
    copies = [("d1", "Upper\nVale", None, "", 50_000), (None, None, None, None, 50_000)]
    assert_rows_equal(loaded.groupBy(loaded.columns).count(), copies)


def test_an_inferred_load_refuses_blank_files_but_not_bare_headers(
    spark, tmp_path, out
):
    def load(case, *contents):
        (tmp_path / case / "plots").mkdir(parents=True)
        for number, content in enumerate(contents):
            (tmp_path / case / "plots" / f"{number}.csv.gz").write_bytes(
                content and gzip.compress(content)
            )
        warehouse.inferred_csv_load(spark, str(tmp_path / case), out, "blanks")

    good = b"acres\n3\n"
    load("good", good, b"acres\n")
    bad = {
        "no_file": [],
        "zero_bytes": [good, b""],
        "one_blank": [b"\r\n" * 999, good],
        "spaces": [b"  \n  \n"],
    }
    for case, contents in bad.items():
        with pytest.raises(warehouse.LoadError, match="plots"):
            load(case, *contents)
        assert_rows_equal(spark.table("blanks.plots"), [(3,)])


def test_drops_are_cleaned_together_with_aliases_over_several_runs(
    spark, tmp_path, out
):
    export = "web_traffic_export"
    source = make_source_tables(spark, dim_district=("district_id", []))

    def take_in(*rows):
        drop = make_source_tables(
            spark,
            web_traffic_export=(
                "traffic_id channel division_name bounce_rate_pct",
                rows,
            ),
        )[export]
        write_csv(drop, str(tmp_path / "drops" / export), mode="append")
        report = intake.export_intake_run(spark, source, out, str(tmp_path / "drops"))
        assert report.count() == 20
        return read_json_output(f"{out}/cleaned/quality_report")[export]

    take_in(("1", " RADIO spot", "North", "10"), ("2", "web search", "North", None))
    (tmp_path / "drops" / export / "wrong.csv").write_text("a,b\n1,2\n")
    counts = take_in(
        ("1", "Radio", "North", "10"),
        ("1", "Radio Spot", "North", "10"),
        ("3", None, "North", "30"),
    )
    metrics = (
        "rows_before",
        "rows_from_workbooks",
        "channel_aliases_applied",
        "duplicate_rows_removed",
    )
    assert [counts[metric] for metric in metrics] == [5, 0, 2, 2]
    cleaned = read_csv(spark, f"{out}/cleaned/{export}", SCHEMAS["fact_web_traffic"])
    assert_rows_equal(
        cleaned.select("channel", "bounce_rate_pct"),
        [("Radio", 10.0), ("Web Search", 20.0), (None, 30.0)],
    )
    assert_rows_equal(
        read_versioned_table(spark, f"{out}/drops/{export}/set_aside").select("reason"),
        [("unexpected_header",)],
    )


def test_workbooks_and_drops_are_cleaned_as_one_export(spark, small, tmp_path, out):
    sheets = {export: {} for export in EXPORT_SCHEMAS}
    for file, sheet, row_no, name, text in workbook_ingest(spark, small).collect():
        sheets[sheet].setdefault((file, row_no), {})[name] = text
    pq.write_table(
        pq.read_table(f"{small}/dim_district.parquet"),
        tmp_path / "dim_district.parquet",
    )
    for export, rows in sheets.items():
        given = pq.read_table(f"{small}/{export}.parquet")
        together = pyarrow.Table.from_pylist(
            [*given.to_pylist(), *rows.values()], given.schema
        )
        pq.write_table(together, tmp_path / f"{export}.parquet")
        write_csv(read_table(spark, small, export), str(tmp_path / "drops" / export))

    _, expected = run_sql(str(tmp_path), expected_sql.QUALITY_REPORT_SQL)
    expected += [
        (export, "rows_from_workbooks", len(rows)) for export, rows in sheets.items()
    ]
    report = intake.export_intake_run(
        spark, small, out, str(tmp_path / "drops"), aliases={}
    )
    assert_rows_equal(
        report, [*expected, ("web_traffic_export", "channel_aliases_applied", 0)]
    )
    assert spark.read.parquet(f"{out}/workbooks/quarantine").columns == [
        "file_name",
        "reason",
    ]


def test_no_dashboard_is_published_from_a_partly_merged_star(
    spark, tiny, out, crash_once
):
    crash_once("fact_sales/table")
    with pytest.raises(RuntimeError, match="simulated crash"):
        intake.export_merge_refresh(spark, tiny, out)
    assert not Path(out, "dashboard").exists()
    moved = intake.export_merge_refresh(spark, tiny, out)
    assert_matches_sql(moved, tiny, expected_sql.MOVED_FIGURES_SQL)
    card = (
        spark.read.parquet(f"{out}/dashboard/summaries/kpi_cards")
        .filter("selection = 'All'")
        .select("revenue_bdt")
    )
    assert_rows_equal(
        card, moved.filter("metric = 'revenue_bdt'").selectExpr("sum(value_after)")
    )


@pytest.mark.parametrize(
    ("merge", "export"),
    [
        (upserts.sales_upsert, "sales_export"),
        (upserts.traffic_upsert, "web_traffic_export"),
        (upserts.customer_upsert, "customers_export"),
    ],
)
def test_rejects_of_all_exports_are_kept_and_never_repeated(spark, out, merge, export):
    for division in ("North", "South", "South"):
        merge(
            spark,
            make_source_tables(spark, **{export: ("division_name", [(division,)])}),
            out,
        )
    rejected = spark.read.parquet(f"{out}/quarantine")
    reason = f"missing_{EXPORT_SCHEMAS[export].names[0]}"
    assert_rows_equal(
        rejected.select("division_name", "reject_reason"),
        [("North", reason), ("South", reason)],
    )


def test_single_csv_files_are_a_source_and_the_gap_log_travels_with_them(
    spark, tiny, tmp_path, out
):
    for name in STORED_STAR_TABLES:
        pyarrow.csv.write_csv(
            pq.read_table(f"{tiny}/{name}.parquet"), tmp_path / f"{name}.csv"
        )
    note = (
        "Stock",
        "Dealers",
        "Late, partial deliveries",
        "Plan by district",
        "High",
        "Open",
        None,
    )
    (tmp_path / f"{GAP_LOG}.csv").write_text(
        ",".join(SCHEMAS[GAP_LOG].names)
        + '\nStock,Dealers,"Late, partial deliveries",Plan by district,High,Open,\n'
    )
    validate_schemas(spark, str(tmp_path), STORED_STAR_TABLES)
    points = publishing.report_pages_refresh(spark, str(tmp_path), f"{out}/report")
    assert_matches_sql(points, tiny, measures_sql.REPORT_VISUALS_SQL)
    pages = "executive_cards division_revenue_map customer_value_slices soil_trend support_overview support_page"
    for name in pages.split():
        expected = getattr(measures_sql, f"{name.upper()}_SQL")
        assert_matches_sql(spark.read.parquet(f"{out}/report/{name}"), tiny, expected)
    assert_rows_equal(spark.read.parquet(f"{out}/report/{GAP_LOG}"), [note])

    publishing.star_csv_publish(spark, str(tmp_path), f"{out}/star")
    warehouse.warehouse_load(spark, f"{out}/star", f"{out}/warehouse", "notes")
    assert_rows_equal(spark.table(f"notes.{GAP_LOG}"), [note])


def test_the_quality_report_counts_the_defects_that_were_injected(spark, tiny, out):
    complete = {
        name: rows.dropna()
        for name, rows in read_star_tables(spark, tiny, STORED_STAR_TABLES).items()
    }
    hit = dict(
        rehearsal_exports_publish(spark, complete, out).drop("dataset").collect()
    )
    report = publishing.export_cleaning_run(
        spark, {**complete, **read_star_tables(spark, out, EXPORT_SCHEMAS)}
    )
    assert dict(
        report.filter("metric NOT LIKE 'rows%' AND metric NOT LIKE 'values%'")
        .drop("dataset")
        .collect()
    ) == {
        "duplicate_rows_removed": hit["duplicate"],
        "non_numeric_conversions_fixed": hit["placeholder"],
        "missing_bounce_rate_pct_imputed_by_division_median": hit["no_bounce"],
        "missing_avg_session_duration_sec_imputed_by_division_median": hit[
            "no_duration"
        ],
        "mixed_date_formats_standardized": hit["day_first"],
        "invalid_negative_quantity_fixed": hit["negative"],
        "missing_division_imputed_via_district_lookup": hit["no_division"],
    }


def test_a_second_cleaning_run_replaces_the_files_and_the_report(
    spark, tiny, rough, out
):
    publishing.export_cleaning_run(spark, tiny, out)
    counters = publishing.export_cleaning_run(spark, rough, out).collect()
    report = read_json_output(f"{out}/quality_report")
    assert_rows_equal(
        counters,
        [
            (dataset, *counter)
            for dataset in report
            for counter in report[dataset].items()
        ],
    )
    cleaned = clean_sales_export(spark, rough)
    assert_rows_equal(read_csv(spark, f"{out}/sales_export", cleaned.schema), cleaned)


@pytest.mark.parametrize("dataset", ["small", "rough"])
def test_the_sql_script_gives_the_same_answers_as_the_analyses(
    spark, request, out, dataset
):
    folder = request.getfixturevalue(dataset)
    orders = {
        "regional_sales": "total_revenue_bdt",
        "top_districts": "district_name",
        "support_sla": "category",
    }
    for name in [
        row.analysis for row in warehouse.analyst_sql_run(spark, folder, out).collect()
    ]:
        sorted_by = (orders[name],) if name in orders else ()
        assert_matches_sql(
            spark.read.parquet(f"{out}/{name}"),
            folder,
            get_expected_sql(name),
            sorted_by,
        )


def test_a_failing_statement_is_named_and_stops_the_script(spark, tiny, out):
    script = "-- name: days\nSELECT * FROM dim_date;\n-- name: broken\nSELECT nothing;\n-- name: never\nSELECT 1 AS n"
    with pytest.raises(warehouse.StatementError, match="statement 2, broken"):
        warehouse.analyst_sql_run(spark, tiny, out, script)
    assert [path.name for path in Path(out).iterdir()] == ["days"]


def test_the_dashboard_is_replaced_whole_and_its_summaries_are_right(
    spark, rough, tiny, out
):
    publishing.dashboard_publish(spark, rough, out)
    summaries = [
        f"{subject}_summary" for subject in ("division", "product", "ticket", "channel")
    ]
    for name in ("monthly_trend", *summaries, "kpi_cards"):
        assert_matches_sql(
            spark.read.parquet(f"{out}/summaries/{name}"), rough, get_expected_sql(name)
        )
    leaders = f"SELECT * EXCLUDE (total_orders) FROM ({plans_sql.TOP_DISTRICTS_SQL})"
    assert_matches_sql(
        spark.read.parquet(f"{out}/summaries/top_districts"), rough, leaders
    )

    stale = Path(out, "marts", "data_sales", "year_month=2000-01")
    assert stale.exists()
    assert_matches_sql(
        publishing.dashboard_publish(spark, tiny, out),
        tiny,
        expected_sql.MART_SIZES_SQL,
    )
    assert not stale.exists()


def test_the_model_keeps_orphans_and_lists_their_keys(spark, rough, out):
    links = bi_model.bi_model_refresh(spark, rough, out).filter("orphan_rows > 0")
    orphans = (
        spark.read.parquet(f"{out}/orphan_keys")
        .groupBy("dimension_table", "fact_table")
        .sum("fact_rows")
    )
    assert_rows_equal(
        orphans, links.select("dimension_table", "fact_table", "orphan_rows")
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/fact_sales"), read_table(spark, rough, "fact_sales")
    )


def test_a_broken_dimension_stops_the_model_before_it_is_written(spark, tiny, out):
    star = read_star_tables(spark, tiny)
    with pytest.raises(KeyViolation, match="dim_product.product_id"):
        bi_model.bi_model_refresh(
            spark,
            {**star, "dim_product": star["dim_product"].union(star["dim_product"])},
            out,
        )
    assert not Path(out).exists()
    with pytest.raises(KeyViolation, match="lacks 1 days"):
        bi_model.validate_dimension(
            "dim_date", CALENDAR.dimension(spark).filter("date != '2025-06-01'")
        )


def test_a_stopped_refresh_resumes_and_a_finished_one_starts_over(
    spark, tiny, out, monkeypatch
):
    started, failing = [], {"analyst_sql_run"}
    stages = ["star_csv_publish", "export_cleaning_run", "eda_kpi_summary"]
    stages += ["warehouse_load", "analyst_sql_run", "dashboard_publish"]

    def watched(stage):
        def run(*arguments, **options):
            started.append(stage.__name__)
            result = stage(*arguments, **options)
            if stage.__name__ in failing:
                raise RuntimeError(f"simulated crash in {failing.pop()}")
            return result

        return run

    for name in stages:
        monkeypatch.setattr(refresh, name, watched(getattr(refresh, name)))
    with pytest.raises(RuntimeError, match="simulated crash"):
        refresh.full_refresh(spark, tiny, out)
    assert started == stages[:5]

    sizes = [9, 16, 1, 91, 10, len(run_sql(tiny, expected_sql.MART_SIZES_SQL)[1])]
    expected = list(zip(range(1, 7), stages, sizes))
    assert_rows_equal(
        refresh.full_refresh(spark, tiny, out, database="after_restart"), expected
    )
    assert started[5:] == stages[4:]
    assert_matches_sql(
        spark.read.parquet(f"{out}/dashboard/summaries/kpi_cards"),
        tiny,
        plans_sql.KPI_CARDS_SQL,
    )
    assert_rows_equal(refresh.full_refresh(spark, tiny, out), expected)
    assert started[7:] == stages


def test_a_refresh_checks_its_inputs_before_writing(spark, tiny, out):
    source = read_star_tables(spark, tiny, [*STORED_STAR_TABLES, *EXPORT_SCHEMAS])
    with pytest.raises(SchemaError, match="sales_export.quantity"):
        refresh.full_refresh(
            spark,
            {**source, "sales_export": source["sales_export"].drop("quantity")},
            out,
        )
    assert not Path(out).exists()


def test_sales_merge_rejects_doubtful_rows_and_survives_a_crash(spark, out, crash_once):
    known = [
        ("same", "2025-01-01", 1),
        ("moved", "2025-01-02", 1),
        ("disputed", "2025-01-03", 1),
        ("old", None, 1),
    ]
    export = [
        ("same", "2025-01-01", "1"),
        ("moved", "2/3/2025", "2"),
        ("new", "2025-04-01", "3"),
    ]
    export += [
        ("new", "1/4/2025", "3.0"),
        ("disputed", "2025-01-03", "4"),
        ("disputed", "tbc", "5"),
    ]
    export += [(None, "2025-01-01", "6"), ("undated", None, "7")]
    columns = "order_id date quantity"
    before = (
        upserts.sales_upsert(
            spark, make_source_tables(spark, fact_sales=(columns, known)), out
        )
        .drop("merge_action")
        .collect()
    )
    source = make_source_tables(
        spark, fact_sales=(columns, known), sales_export=(columns, export)
    )

    crash_once("table")
    with pytest.raises(RuntimeError, match="simulated crash"):
        upserts.sales_upsert(spark, source, out)
    assert_rows_equal(
        read_versioned_table(spark, f"{out}/table").select(*before[0].asDict()), before
    )

    merged = [
        ("same", 1.0, "replaced"),
        ("moved", 2.0, "replaced"),
        ("new", 3.0, "inserted"),
    ]
    merged += [("disputed", 1.0, "kept"), ("old", 1.0, "kept")]
    for _ in range(2):
        assert_rows_equal(
            upserts.sales_upsert(spark, source, out).select(
                "order_id", "quantity", "merge_action"
            ),
            merged,
        )
    assert len(read_versioned_table(spark, f"{out}/table").columns) == 14
    reasons = [
        "conflicting_versions",
        "conflicting_versions",
        "missing_order_id",
        "missing_date",
    ]
    rejected = spark.read.parquet(f"{out}/quarantine").orderBy("quantity").collect()
    assert [row.reject_reason for row in rejected] == reasons


def test_traffic_merge_rewrites_only_the_months_concerned(spark, out):
    columns = "traffic_id date sessions"
    known = [(1, "2025-01-01", 10), (2, "2025-02-01", 20)]
    upserts.traffic_upsert(
        spark, make_source_tables(spark, fact_web_traffic=(columns, known)), out
    )
    january = VersionedTable(spark, f"{out}/table").folders(["2025-01"])
    source = make_source_tables(
        spark,
        fact_web_traffic=(columns, known),
        web_traffic_export=(columns, [("2", "2025-03-01", "25")]),
    )
    assert_rows_equal(
        upserts.traffic_upsert(spark, source, out),
        [("2025-01", 1, 0, 0, 10, 0), ("2025-03", 0, 1, 0, 25, 0)],
    )
    assert (
        VersionedTable(spark, f"{out}/table").folders(["2025-01", "2025-02"]) == january
    )


def test_a_customer_merge_with_repeated_ids_is_not_published(spark, out):
    source = make_source_tables(
        spark,
        dim_customer=("customer_id", [("a",), ("a",)]),
        customers_export=("customer_id", [("b",)]),
    )
    with pytest.raises(KeyViolation, match="customer_id"):
        upserts.customer_upsert(spark, source, out)
    assert (
        read_versioned_table(spark, f"{out}/table")
        .filter("customer_id = 'b'")
        .isEmpty()
    )


def test_csv_drops_land_once_and_bad_files_are_set_aside(
    spark, rough, tmp_path, out, crash_once
):
    drops = tmp_path / "drops"
    export = "customers_export"
    rows = read_table(spark, rough, export)
    header = ",".join(EXPORT_SCHEMAS[export].names)
    write_csv(rows.repartition(3), str(drops / export))
    export_csv_landing(spark, str(drops), out)

    late = {
        "excel.csv": f'{chr(0xFEFF)}{header}\r\n c ,"",,N/A,NaN,,\r\n{header}\r\n',
        "swapped.csv": ",".join(reversed(EXPORT_SCHEMAS[export].names))
        + "\n1,2,3,4,5,6,7\n",
        "headless.csv": "1,2,3,4,5,6,7\n",
        "wider.csv": f"{header},memo\n1,2,3,4,5,6,7,8\n",
        "torn.csv": f"{header}\n1,2,3,4,5,6,7\n1,2,3",
    }
    for name, content in late.items():
        (drops / export / name).write_bytes(content.encode())
        backdate_file(drops / export / name, days=60)
    for table in ("landed", "set_aside"):
        crash_once(table, "after")
        with pytest.raises(Exception, match="simulated crash"):
            export_csv_landing(spark, str(drops), out)

    expected = [
        *rows.collect(),
        (" c ", "", None, "N/A", "NaN", None, None),
        tuple(EXPORT_SCHEMAS[export].names),
    ]
    for _ in range(2):
        profile = export_csv_landing(spark, str(drops), out)
        assert_rows_equal(
            read_versioned_table(spark, f"{out}/{export}/landed"), expected
        )
    assert {row.row_count for row in profile.collect() if row.dataset == export} == {
        len(expected)
    }
    set_aside = [
        (Path(file).stem, reason)
        for file, reason in read_versioned_table(
            spark, f"{out}/{export}/set_aside"
        ).collect()
    ]
    wrong_headers = [
        (name, "unexpected_header") for name in ("swapped", "headless", "wider")
    ]
    assert_rows_equal(set_aside, [*wrong_headers, ("torn", "ragged_rows")])


def test_deliveries_restate_only_their_months_and_count_a_reading_once(
    spark, tmp_path, out, crash_once
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver(name, *readings):
        rows = [
            (number, f"2025-{month}-10", device, "North", ph)
            for number, month, device, ph in readings
        ]
        columns = "reading_id date device_id division_name soil_ph"
        pq.write_table(
            make_arrow_table("fact_iot_readings", columns, rows), inbox / name
        )

    def refreshed():
        rollup = telemetry_incremental_refresh(spark, str(inbox), out)
        return rollup.select("year_month", "readings", "avg_soil_ph", "active_devices")

    deliver("1.parquet", (1, "01", "a", 6.0), (1, "01", "a", 6.0), (2, "02", "a", 7.0))
    assert_rows_equal(refreshed(), [("2025-01", 1, 6.0, 1), ("2025-02", 1, 7.0, 1)])
    february = VersionedTable(spark, f"{out}/rollup").folders(["2025-02"])

    deliver("2.parquet", (2, "02", "a", 7.0), (3, "01", "a", 7.0), (4, "01", "b", None))
    deliver("3.parquet", (3, "01", "a", 7.0), (5, "03", None, 5.0))
    for table in ("rollup", "devices", "readings"):
        crash_once(table, "after")
        with pytest.raises(RuntimeError, match="simulated crash"):
            refreshed()
        deliver("0.parquet", (5, "03", None, 5.0))
    assert_rows_equal(
        refreshed(),
        [("2025-01", 3, 6.5, 2), ("2025-02", 1, 7.0, 1), ("2025-03", 1, 5.0, 0)],
    )
    rollup = VersionedTable(spark, f"{out}/rollup")
    assert rollup.folders(["2025-02"]) == february
    refreshed()
    assert VersionedTable(spark, f"{out}/rollup").version == rollup.version


def test_the_headline_record_on_a_worked_example(spark, out):
    traffic = [(f"2025-11-0{n}", 100, float(n)) for n in range(1, 6)] + [
        ("2024-12-31", 9999, 99.0)
    ]
    traffic += [(f"2025-12-0{n}", 65, 2.0 * n) for n in range(1, 6) for _ in range(2)]
    source = make_source_tables(
        spark,
        fact_web_traffic=("date sessions conversion_rate_pct", traffic),
        fact_sales=("total_amount_bdt", [("10.25",), (None,)]),
        fact_iot_readings=(
            "device_id alert_flag",
            [("a", True), ("a", False), ("b", False), (None, None)],
        ),
        fact_support_tickets=("csat_score", [(4,)] * 7 + [(5,), (None,)]),
    )
    [record] = publishing.eda_kpi_summary(spark, source, out).collect()
    test = (1.897, pytest.approx(0.107531, abs=1e-6), False)
    assert tuple(record) == (
        3.0,
        6.0,
        100.0,
        100.0,
        130.0,
        30.0,
        *test,
        Decimal("10.25"),
        2,
        2,
        33.33,
        4.12,
    )
    assert len(list(Path(out, "charts").iterdir())) == 5


def test_the_headline_and_its_charts_read_each_reading_once(spark, tiny, out):
    source = read_star_tables(spark, tiny)
    seen = spark.sparkContext.accumulator(0)
    readings = source["fact_iot_readings"]

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    source["fact_iot_readings"] = readings.mapInArrow(counted, readings.schema)
    publishing.eda_kpi_summary(spark, source, out)
    assert seen.value == readings.count()
    assert_rows_equal(
        spark.read.parquet(f"{out}/charts/alert_type_mix"),
        run_sql(tiny, plans_sql.ALERT_TYPE_MIX_SQL)[1],
    )


@pytest.mark.parametrize("dataset", ["rough", "empty"])
@pytest.mark.parametrize(
    ("job", "outputs"),
    [(publishing.eda_kpi_summary, 6), (publishing.dashboard_publish, 7)],
)
def test_summaries_share_totals_and_equal_the_analyses(
    spark, request, out, monkeypatch, dataset, job, outputs
):
    source, planned = read_star_tables(spark, request.getfixturevalue(dataset)), {}
    source |= {
        name: source[name].union(source[name])
        for name in ("fact_sales", "fact_web_traffic")
    }
    monkeypatch.setattr(
        publishing,
        "write_datasets",
        lambda _, datasets, folder: planned.update(datasets),
    )
    monkeypatch.setattr(
        publishing,
        "write_json",
        lambda rows, path: planned.update(headline_record=rows),
    )
    job(spark, source, out)

    analyses = {
        analysis.__name__: analysis
        for analysis in (*COMMANDS, publishing.headline_record)
    }
    assert len(planned) == outputs
    for name, rows in planned.items():
        assert not re.search(
            "/(fact|data)_(sales|web_traffic|traffic)", " ".join(rows.inputFiles())
        ), name
        alone = analyses[name](spark, source).select(rows.columns)
        assert rows.dtypes == alone.dtypes
        assert_rows_equal(rows, alone)


def test_the_headline_record_keeps_undefined_fields(spark, empty, out):
    publishing.eda_kpi_summary(spark, empty, out)
    record = read_json_output(f"{out}/kpi_summary")
    assert len(record) == 14
    assert {name: value for name, value in record.items() if value is not None} == {
        "total_orders": 0,
        "total_devices_deployed": 0,
    }
