"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName
from tilth.operators.joins import broadcast_if_small, join_null_safe

WORD = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document even when IDs are null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "content")


def empty_if_null(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD), 0)


def build_identity_columns(*extra_columns: ColumnOrName) -> list[Column]:
    """The ``IDENTITY`` columns of a document: its id, and a hash of its text and of any other columns that matter."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text", *extra_columns).alias("content"),
    ]


def wrap_documents(documents_df: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return the identity columns plus the original row, nested in a ``row`` struct to avoid name collisions."""
    return documents_df.select(
        *build_identity_columns(*extra_columns), F.struct("*").alias("row")
    )


def without(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join documents on their identity, keeping all columns. Text is shuffled only if ``excluded_df`` is large."""
    excluded_keys_df = broadcast_if_small(
        excluded_df.select(*IDENTITY_COLUMNS).distinct()
    )
    return join_null_safe(
        wrap_documents(documents_df), excluded_keys_df, IDENTITY_COLUMNS, "left_anti"
    ).select("row.*")


def select_once(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select expensive expressions, ensuring that each is evaluated only once per row.

    With a plain ``select``, Spark inlines an expression where it is used, which may be in a lambda or an explode loop.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
