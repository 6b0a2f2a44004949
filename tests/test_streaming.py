"""The streams end at the batch answer, whatever the arrival order, the batch boundaries and the crashes on the way."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    backdate_file,
    day,
)
from tilth.sources import versioned
from tilth.sources.versioned import VersionedTable
from tilth.streaming import expected_sql as sql
from tilth.streaming import telemetry
from tilth.streaming.runner import Pace
from tilth.streaming.sales import stream_sales_cards
from tilth.streaming.support import stream_tickets_after_alerts

READINGS = "fact_iot_readings"
TICKETS = "fact_support_tickets"

# Each stream with its expected result, and its stored tables in the order in which a batch changes them.
STREAM_CASES = {
    telemetry.stream_telemetry_ingest: (
        sql.READING_OUTCOMES_SQL,
        ["accepted", "quarantine"],
    ),
    telemetry.stream_weekly_alerts: (sql.WEEKLY_ALERTS_SQL, ["weekly", "seen"]),
    telemetry.stream_device_status: (sql.DEVICE_STATUS_SQL, ["status"]),
    telemetry.stream_alert_episodes: (sql.ALERT_EPISODES_SQL, ["episodes", "seen"]),
    stream_sales_cards: (sql.SALES_CARDS_SQL, ["cards"]),
    stream_tickets_after_alerts: (
        sql.TICKETS_AFTER_ALERTS_SQL,
        ["matches", "alerts", "tickets"],
    ),
}


def write_input_file(inbox, name, rows, age_days=0):
    folder = inbox / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, path := folder / f"delivery-{len(list(folder.iterdir()))}.parquet"
    )
    backdate_file(path, age_days)


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.__name__)
def test_shuffled_arrivals_with_a_crash_at_every_step(
    spark, rough, tmp_path, out, crash_once, stream
):
    expected, stored_tables = STREAM_CASES[stream]
    inbox, waves = tmp_path / "inbox", [{}, {}, {}]
    for name in (READINGS, TICKETS, "fact_sales"):
        rows = pq.read_table(f"{rough}/{name}.parquet")
        order = random.Random(1).sample(range(len(rows)), len(rows))
        for number, wave in enumerate(waves):
            wave[name] = rows.take(order[number :: len(waves)])

    def arrive(wave, age_days=0):
        for name, rows in wave.items():
            write_input_file(inbox, name, rows, age_days)

    arrive(waves[0])
    for name in ("dim_customer", "dim_division", "dim_product"):
        shutil.copy(f"{rough}/{name}.parquet", inbox)
    stream(spark, str(inbox), out)

    arrive(waves[1])
    for table, moment in [
        (stored_tables[0], "before"),
        *[(table, "after") for table in stored_tables],
    ]:
        crash_once(table, moment)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            stream(spark, str(inbox), out)

    # A backfill keeps the old modification times of its files.
    arrive(waves[2], age_days=60)
    arrive({READINGS: waves[0][READINGS]})
    assert_matches_sql(
        stream(spark, str(inbox), out, Pace(files_per_batch=1)), rough, expected
    )
    assert_matches_sql(stream(spark, str(inbox), out), rough, expected)


def make_alert_readings(*readings):
    rows = [
        (number, f"2025-{date}", "d", "c", True, "Low Battery")
        for number, date in readings
    ]
    return make_arrow_table(
        READINGS, "reading_id date device_id customer_id alert_flag alert_type", rows
    )


def test_a_late_alert_unites_two_episodes_across_a_month_end(spark, tmp_path, out):
    write_input_file(
        tmp_path,
        READINGS,
        make_alert_readings((1, "01-25"), (2, "02-08"), (3, "02-16")),
    )
    assert telemetry.stream_alert_episodes(spark, str(tmp_path), out).count() == 3
    write_input_file(
        tmp_path, READINGS, make_alert_readings((4, "02-01"), (1, "01-25"))
    )
    episodes = telemetry.stream_alert_episodes(spark, str(tmp_path), out).drop(
        "device_id", "alert_type"
    )
    assert_rows_equal(
        episodes,
        [
            (day("2025-01-25"), day("2025-02-08"), 3),
            (day("2025-02-16"), day("2025-02-16"), 1),
        ],
    )


def test_a_small_batch_reads_no_unrelated_month(spark, tmp_path, out, monkeypatch):
    lasting = [
        (10 + week, str(day("2025-03-29") + timedelta(weeks=week))[5:])
        for week in range(7)
    ]
    write_input_file(
        tmp_path, READINGS, make_alert_readings((1, "01-10"), *lasting, (2, "09-10"))
    )
    telemetry.stream_alert_episodes(spark, str(tmp_path), out)
    reset_clock = make_alert_readings((4, "01-01")).set_column(
        3, "date", [[day("2000-01-01")]]
    )
    write_input_file(tmp_path, READINGS, make_alert_readings((3, "03-22")))
    write_input_file(tmp_path, READINGS, reset_clock)

    opened, read = [], VersionedTable._read
    with monkeypatch.context() as watching:
        watching.setattr(
            VersionedTable,
            "_read",
            lambda table, paths: opened.append(paths) or read(table, paths),
        )
        episodes = telemetry.stream_alert_episodes(spark, str(tmp_path), out)
    *during_the_batch, _ = opened
    assert {path[-7:] for paths in during_the_batch for path in paths} == {
        "2000-01",
        "2025-03",
        "2025-05",
    }
    united = episodes.filter("alert_readings > 1").drop("device_id", "alert_type")
    assert_rows_equal(united, [(day("2025-03-22"), day("2025-05-10"), 8)])


def test_a_batch_writes_only_the_status_of_its_own_devices(spark, tmp_path, out):
    columns = "reading_id date device_id"
    write_input_file(
        tmp_path,
        READINGS,
        make_arrow_table(
            READINGS, columns, [(n, "2025-01-01", f"d{n}") for n in range(100)]
        ),
    )
    telemetry.stream_device_status(spark, str(tmp_path), out)
    before = set(Path(out, "status").rglob("*.parquet"))
    write_input_file(
        tmp_path,
        READINGS,
        make_arrow_table(READINGS, columns, [(500, "2025-02-01", "d7")]),
    )
    status = telemetry.stream_device_status(spark, str(tmp_path), out)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(Path(out, "status").rglob("*.parquet")) - before
        )
        == 1
    )
    assert_rows_equal(
        status.select("last_reading_id"), [(500 if n == 7 else n,) for n in range(100)]
    )


@pytest.mark.parametrize(
    ("stream", "table", "figure"),
    [
        (telemetry.stream_telemetry_ingest, "quarantine", "count(*)"),
        (telemetry.stream_weekly_alerts, "seen", "sum(readings)"),
        (telemetry.stream_device_status, "status", "sum(last_reading_id)"),
    ],
)
def test_folders_stay_few_over_many_batches(
    spark, tiny, tmp_path, out, monkeypatch, stream, table, figure
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 2)
    for name in ("dim_customer", "dim_division"):
        shutil.copy(f"{tiny}/{name}.parquet", tmp_path)
    for number in range(1, 6):
        write_input_file(
            tmp_path, READINGS, make_alert_readings((number, "01-15"), (1, "01-15"))
        )
    assert_rows_equal(
        stream(spark, str(tmp_path), out, Pace(files_per_batch=1)).selectExpr(figure),
        [(5,)],
    )
    assert len(VersionedTable(spark, f"{out}/{table}").folders()) <= 3


def test_tickets_and_alerts_find_each_other_in_either_order(spark, tmp_path, out):
    def run():
        return stream_tickets_after_alerts(spark, str(tmp_path), out).select(
            "ticket_id", "alert_readings"
        )

    write_input_file(
        tmp_path,
        TICKETS,
        make_arrow_table(
            TICKETS, "ticket_id date customer_id", [("early", "2025-02-03", "c")]
        ),
    )
    write_input_file(
        tmp_path, READINGS, make_alert_readings((1, "01-26"), (2, "02-04"))
    )
    assert_rows_equal(run(), [])
    write_input_file(tmp_path, READINGS, make_alert_readings((3, "01-27")))
    assert_rows_equal(run(), [("early", 1)])
    write_input_file(
        tmp_path,
        TICKETS,
        make_arrow_table(
            TICKETS, "ticket_id date customer_id", [("late", "2025-02-02", "c")]
        ),
    )
    assert_rows_equal(run(), [("early", 1), ("late", 2)])


def test_accepted_readings_are_stored_by_month_without_nan(spark, rough, out):
    telemetry.stream_telemetry_ingest(spark, rough, out)
    accepted = VersionedTable(spark, f"{out}/accepted")
    assert len(accepted.read().columns) == 18
    assert accepted.read().filter("isnan(soil_ph) OR isnan(battery_pct)").isEmpty()
    assert {
        row.date.strftime("%Y-%m") for row in accepted.read(["2025-12"]).collect()
    } == {"2025-12"}


def test_a_wrong_folder_is_an_error_and_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=READINGS):
        telemetry.stream_weekly_alerts(spark, str(tmp_path))
