"""Helpers for creating databases and registering tables in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tilth.sources.files import qualify_path
from tilth.sources.tables import SchemaError


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a database at ``path`` if one with that name does not already exist."""
    sql_args = {"name": name, "folder": qualify_path(spark, path)}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder", sql_args
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    redefine: bool = False,
) -> DataFrame:
    """Create or repoint an external table over a fully written Parquet directory. Repointing is atomic for readers.

    With ``redefine``, an external table with a different schema is dropped and recreated, leaving its files intact.
    """
    location = qualify_path(spark, path)
    if (
        spark.catalog.tableExists(name)
        and spark.table(name).schema.simpleString() != schema.simpleString()
    ):
        if not (redefine and spark.catalog.getTable(name).tableType == "EXTERNAL"):
            raise SchemaError(
                f"{name} exists with other columns; migrate it or load into another database"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    if not spark.catalog.tableExists(name):
        return spark.catalog.createTable(name, location, "parquet", schema)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
        {"name": name, "folder": location},
    )
    spark.catalog.refreshTable(name)
    return spark.table(name)
