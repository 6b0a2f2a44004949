"""Builders for edge-case and empty variants of the sample tables."""

import math
import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tilth.model.schemas import EXPORT_SCHEMAS, GAP_LOG, SCHEMAS

STORED_TABLES = [name for name in SCHEMAS if name not in ("dim_date", GAP_LOG)]
STATIC_DIMENSIONS = ("dim_division", "dim_district", "dim_product")
NON_NULL_DATE_TABLES = ("fact_web_traffic", "fact_iot_readings", "fact_support_tickets")
NO_BREAK_SPACE = chr(0xA0)

# Synthetic values chosen to exercise the edge cases of each column type.
EDGE_CASE_VALUES = {
    pa.string(): [
        "",
        " ",
        "None",
        "N/A",
        'a "quoted", b\\',
        "two\r\nlines\n",
        " Web Search",
        "Zoë",
        "#note",
    ],
    pa.float64(): [
        math.nan,
        math.nan,
        0.0,
        -1.5,
        5.2,
        7.8,
        15.0,
        85.0,
        100.0,
        6.125,
        9999.99,
    ],
    pa.int64(): [0, 0, -1, 2, 100, 2_000_000],
    pa.bool_(): [True, False],
    pa.decimal128(18, 2): [
        Decimal("0.00"),
        Decimal("-2500.50"),
        Decimal("0.50"),
        Decimal("123456789012.34"),
    ],
    pa.date32(): [
        *[
            date(2000, 1, 1),
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 11, 30),
            date(2025, 12, 1),
        ],
        *[
            date(2026, 3, 31),
            date(2026, 4, 1),
            date(2026, 4, 23),
            date(2026, 4, 30),
            date(2026, 5, 1),
        ],
    ],
}
EDGE_CASE_CELLS = [
    *[
        "",
        " ",
        "NaN",
        "n/a",
        "Infinity",
        "1e3",
        "2d",
        "0x10",
        "+4",
        "-3",
        "007",
        "3.0",
        "2.5",
        ".5",
        "5.",
        " 12 ",
    ],
    *[
        "1,200",
        "0.005",
        "9" * 19,
        "9" * 25,
        "2025",
        "2025-02-30",
        "0000-01-01",
        "2025-3-4",
        "2025-03-04T10:00",
    ],
    *[
        "4/3/2025",
        "07/23/2025",
        " 2025-03-04 ",
        f"{NO_BREAK_SPACE}POSTER qr\t",
        "newFURROW ",
        "two  words",
    ],
]


def _inject_edge_cases(table: pa.Table, name: str, rng: random.Random) -> pa.Table:
    rows = table.to_pylist()
    if name == "fact_iot_readings":
        rows = list({row["reading_id"]: row for row in rows}.values())
    fields = list(table.schema) if name in EXPORT_SCHEMAS else list(table.schema)[1:]
    for row in rows:
        for field in fields:
            random_value = rng.random()
            if random_value < 0.08:
                row[field.name] = rng.choice(
                    EDGE_CASE_CELLS
                    if name in EXPORT_SCHEMAS
                    else EDGE_CASE_VALUES[field.type]
                )
            elif random_value < 0.16 and not (
                field.name == "date" and name in NON_NULL_DATE_TABLES
            ):
                row[field.name] = None
        if name.startswith("fact_") and rng.random() < 1 / 3:
            hot_keys = {"customer_id": "CU000000417", "device_id": "SN000000052"}
            row.update({key: value for key, value in hot_keys.items() if key in row})
    if name in EXPORT_SCHEMAS or name == "fact_iot_readings":
        rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def write_edge_case_tables(source_dir: str, output_dir, seed: int = 7) -> str:
    """Write the tables with added nulls, edge cases, skewed customer and device keys, and a heavily duplicated row."""
    rng = random.Random(seed)
    for name in STORED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        copy_unchanged = name in STATIC_DIMENSIONS or name == "export_workbooks"
        pq.write_table(
            table if copy_unchanged else _inject_edge_cases(table, name, rng),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def write_empty_facts(source_dir: str, output_dir) -> str:
    """Copy the static dimensions unchanged and write all other tables with no rows."""
    for name in STORED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in STATIC_DIMENSIONS else table.slice(0, 0),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
