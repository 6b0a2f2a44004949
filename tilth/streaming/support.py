"""Streaming join of support tickets with device alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.operators.joins import lookup_join, salted_lookup_join
from tilth.operators.merge import Ledger, first_arrivals, upsert
from tilth.operators.rows import union_by_name
from tilth.sources.scratch import checkpoint, new_scratch_path
from tilth.sources.tables import Source
from tilth.sources.versioned import VersionedTable, partition_by_month
from tilth.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

LOOKBACK_DAYS = 7

_CUSTOMER_DAY_KEYS = ["customer_id", "date"]


def find_tickets_after_alerts(tickets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return tickets whose customer had alerts that day or in the week before, with the alert count and latest date.

    A direct join would pair every alert of a large customer with each of its tickets. Instead, alerts are counted
    per customer and day, summed over a sliding window, and joined to the tickets on customer and date.
    """
    events = [
        alerts.select(*_CUSTOMER_DAY_KEYS, F.lit(True).alias("is_alert")),
        tickets.select(_CUSTOMER_DAY_KEYS),
    ]
    daily_counts = (
        union_by_name(events)
        .groupBy(_CUSTOMER_DAY_KEYS)
        .agg(F.count("is_alert").alias("alerts"), F.count("*").alias("marks"))
    )
    lookback_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-LOOKBACK_DAYS, 0)
    )
    rolling_counts = daily_counts.withColumns(
        {
            "alert_readings": F.sum("alerts").over(lookback_window),
            "last_alert_date": F.max(F.when(F.col("alerts") > 0, F.col("date"))).over(
                lookback_window
            ),
        }
    )
    ticket_days_with_alerts = rolling_counts.filter(
        (F.col("marks") > F.col("alerts")) & (F.col("alert_readings") > 0)
    )
    matched = salted_lookup_join(
        tickets, ticket_days_with_alerts, _CUSTOMER_DAY_KEYS, ["ticket_id"]
    ).filter(F.col("alert_readings").isNotNull())
    return matched.select(
        "ticket_id",
        "customer_id",
        F.col("date").alias("ticket_date"),
        "alert_readings",
        "last_alert_date",
    )


def _read_state_in_window(
    ledger: Ledger, events: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Read the ledger rows for the customers in ``events``, within the given window around any event date."""
    if not ledger.folders():
        return ledger.read()
    window_date = F.explode(
        F.sequence(F.date_sub("date", days_before), F.date_add("date", days_after))
    )
    window_dates_df = events.select("date").distinct().select(window_date.alias("date"))
    months, dates = window_dates_df.agg(
        F.collect_set(ledger.partition), F.collect_set("date")
    ).first()
    customers = events.select("customer_id", F.lit(True).alias("_in_news")).distinct()
    state_df = ledger.read(months).filter(F.col("date").isin(dates))
    return (
        lookup_join(state_df, customers, ["customer_id"])
        .filter("_in_news")
        .drop("_in_news")
    )


def stream_tickets_after_alerts(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``out/matches`` table of tickets that follow a device alert. Either side may arrive first.

    Both streams run in one query, so they share a checkpoint and no match is missed. Each batch recomputes the
    tickets that its new tickets and alerts can affect, which makes replays idempotent.
    """
    out = out or new_scratch_path(spark, "ticket-alerts")
    tickets = (
        read_stream(spark, source, "fact_support_tickets", pace)
        .select("ticket_id", *_CUSTOMER_DAY_KEYS)
        .dropna()
    )
    readings = read_stream(spark, source, "fact_iot_readings", pace)
    alerts = (
        readings.filter("alert_flag").select("reading_id", *_CUSTOMER_DAY_KEYS).dropna()
    )
    ticket_ledger = Ledger(spark, f"{out}/tickets", tickets.schema, "ticket_id")
    alert_ledger = Ledger(spark, f"{out}/alerts", alerts.schema, "reading_id")
    schema = find_tickets_after_alerts(
        ticket_ledger.read([]), alert_ledger.read([])
    ).schema
    matches_table = VersionedTable(
        spark, f"{out}/matches", schema, partition_by_month("ticket_date")
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with (
            first_arrivals(
                ticket_ledger, batch_df.select(tickets.columns).dropna()
            ) as new_tickets,
            first_arrivals(
                alert_ledger, batch_df.select(alerts.columns).dropna()
            ) as new_alerts,
        ):
            affected_tickets = new_tickets.rows.unionByName(
                _read_state_in_window(ticket_ledger, new_alerts.rows, 0, LOOKBACK_DAYS)
            )
            relevant_alerts = new_alerts.rows.unionByName(
                _read_state_in_window(alert_ledger, affected_tickets, LOOKBACK_DAYS, 0)
            )
            upsert(
                matches_table,
                checkpoint(
                    find_tickets_after_alerts(affected_tickets, relevant_alerts)
                ),
                ["ticket_id"],
            )

    run_stream(union_by_name([tickets, alerts]), process_batch, out, pace)
    return matches_table.read()
