"""Streaming sales aggregates over the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.numeric import zero_if_null
from tilth.model.schemas import DATE, MONEY_TOTAL, STRING, LONG, columns
from tilth.operators.merge import merge_increments
from tilth.sources.scratch import new_scratch_path
from tilth.sources.tables import Source, read_table
from tilth.sources.versioned import VersionedTable, partition_by_year
from tilth.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

SALES_CARD_KEYS = ("date", "customer_segment", "tier")
SALES_CARD_SCHEMA = columns(
    date=DATE,
    customer_segment=STRING,
    tier=STRING,
    orders=LONG,
    units_sold=LONG,
    revenue_bdt=MONEY_TOTAL,
)


def aggregate_sales_cards(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, units and revenue by day, customer segment and product tier.

    Orders are pre-aggregated before the customer join to limit skew: even a very large customer contributes only one
    row per day and product.
    """
    order_totals = orders.groupBy("date", "customer_id", "product_id").agg(
        F.count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount_bdt").alias("revenue"),
    )
    return (
        order_totals.join(
            customers.select("customer_id", "customer_segment"), "customer_id", "left"
        )
        .join(
            products.select("product_id", F.col("category").alias("tier")),
            "product_id",
            "left",
        )
        .groupBy(*SALES_CARD_KEYS)
        .agg(
            F.sum("orders").alias("orders"),
            zero_if_null(F.sum("units")).alias("units_sold"),
            zero_if_null(F.sum("revenue")).cast(MONEY_TOTAL).alias("revenue_bdt"),
        )
    )


def stream_sales_cards(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``out/cards`` table of daily sales by customer segment and product tier, including late orders."""
    out = out or new_scratch_path(spark, "sales-cards")
    orders = read_stream(spark, source, "fact_sales", pace).filter(
        F.col("date").isNotNull()
    )
    cards_table = VersionedTable(
        spark, f"{out}/cards", SALES_CARD_SCHEMA, partition_by_year()
    )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        customers = read_table(spark, source, "dim_customer")
        products = read_table(spark, source, "dim_product")
        merge_increments(
            cards_table,
            aggregate_sales_cards(batch_df, customers, products),
            SALES_CARD_KEYS,
            batch_key,
        )

    run_stream(
        orders.select(
            "date", "customer_id", "product_id", "quantity", "total_amount_bdt"
        ),
        process_batch,
        out,
        pace,
    )
    return cards_table.read()
