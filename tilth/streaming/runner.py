"""Helpers for reading tables as streams and running micro-batch queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tilth.model.schemas import SCHEMAS
from tilth.sources.files import exists
from tilth.sources.tables import Source, read_table


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream.

    With an ``interval`` such as ``"1 minute"``, the stream runs until stopped. Without one, it processes all available
    data and exits.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    @property
    def file_options(self) -> dict[str, int | str]:
        """File source options. Overrides ``maxFileAge``, whose default skips new files modified over a week ago."""
        return {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "365000d"}


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, source: Source, name: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream a table's Parquet files with the declared schema. A mapping source may hold any streaming DataFrame."""
    if isinstance(source, Mapping):
        return read_table(spark, source, name)
    if not exists(spark, f"{source}/{name}.parquet"):
        raise FileNotFoundError(f"there is no {name}.parquet in {source}")
    reader = spark.readStream.schema(SCHEMAS[name]).options(**trigger.file_options)
    # A plain path must be a directory, whereas a glob pattern also matches a single-file table.
    return reader.parquet(f"{source}/{{{name}.parquet}}").select(SCHEMAS[name].names)


def run_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    out: str,
    trigger: Pace = AVAILABLE_NOW,
    mode: str = "append",
) -> None:
    """Run a streaming query, calling ``process_batch`` with each micro-batch and its key, ``query_id/batch_id``.

    After a failure, the last batch is replayed with the same key.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}/{batch_id}")

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.foreachBatch(on_batch)
        .outputMode(mode)
        .trigger(**trigger_options)
    )
    query = writer.option("checkpointLocation", f"{out}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
