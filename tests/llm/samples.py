"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "size",
        "row",
        "content",
        "range",
        "position",
        "words",
        "spans",
        "fingerprint",
        "doc",
        "count",
    ),
    *(
        "assessment",
        "kept",
        "copy",
        "epoch",
        "ids",
        "training",
        "chunk",
        "license",
        "folder",
        "odd.`name",
    ),
)

_SYLLABLES = "ba be do ka li mo nu pe ra si ta ve th er on an ing é ß".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate text with Zipf-like word frequencies, so it compresses about as well as natural language."""
    vocab_rng = random.Random(0)
    rng = random.Random(seed)
    vocab = [
        "".join(vocab_rng.choices(_SYLLABLES, k=vocab_rng.randint(1, 4)))
        for _ in range(3000)
    ]
    return " ".join(
        rng.choices(vocab, [1 / rank for rank in range(5, 3005)], k=num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return regular documents plus nulls, blanks, a very long text, duplicate and boundary IDs, and duplicate rows."""
    regular_rows = [
        (doc_id, generate_text(30 + 17 * doc_id, doc_id), "abc"[doc_id % 3])
        for doc_id in range(30)
    ]
    return [
        *regular_rows,
        *[regular_rows[3]] * 3,
        (4, generate_text(50, 104), "a"),
        (None, generate_text(60, 105), "b"),
        (None, None, None),
        (40, None, "a"),
        (41, "", None),
        (42, " \t\r\n\x0b\x0c ", "empty"),
        (43, generate_text(40_000, 106), None),
        (44, regular_rows[5][1], "c"),
        (
            -(2**63),
            "ONE Été\u00a0İ 漢字 \U0001f331 ΟΔΟΣ. e\u0301 \u0301x\x00y\x1f <|endoftext|> it's",
            "b",
        ),
        (2**63 - 1, "word", "b"),
    ]


def documents(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame from ``(doc_id, text[, source])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def append_conflicting_values(rows: list[tuple]) -> list[tuple]:
    """Extend each row with the values that ``with_conflicting_columns`` adds."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def split_lowercase(text: str | None) -> list[bytes]:
    return [word.lower() for word in split(text)]
