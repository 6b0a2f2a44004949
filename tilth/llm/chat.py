"""Format chat records as training text with a loss mask, and parse the formatted text back.

A conversation may span any number of records, distinguished by ``part``. Each record is formatted in its own partition
and the conversation's text is its parts concatenated in order, so a huge conversation is never held in memory at once.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tilth.llm.arrays import slice_batches
from tilth.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from tilth.llm.corpus import select_once

_SLICE_BYTES = 2**22
_DIGESTS_PER_BATCH = 4096
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders a turn as ``start``, role, ``body``, text, ``end`` and a newline.

    Within roles and texts, the three markers are escaped as ``\1``, ``\2`` and ``\3``, and a backslash as ``\0``. This
    prevents a text from injecting a turn and keeps the escaping reversible.
    """

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = {self.start, self.body, self.end}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "the markers must differ and look like <name>, so that they can't overlap in a text"
            )

    def _escapes(self) -> list[tuple[Column, Column]]:
        reserved_tokens = ("\\", self.start, self.body, self.end)
        return [
            (F.lit(token), F.lit(f"\\{index}"))
            for index, token in enumerate(reserved_tokens)
        ]

    def escape(self, text: Column) -> Column:
        """Replace markers and backslashes with their escape sequences."""
        for token, escape_sequence in self._escapes():
            text = F.replace(text, token, escape_sequence)
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the markers and backslashes replaced by ``escape``."""
        for token, escape_sequence in reversed(self._escapes()):
            text = F.replace(text, escape_sequence, token)
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped turns."""
        pattern = F.lit(rf"(?s)\Q{self.start}\E(.*?)\Q{self.body}\E(.*?)\Q{self.end}\E")
        roles, texts = (
            F.transform(F.regexp_extract_all(formatted, pattern, group), self.unescape)
            for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: F.struct(role.alias("role"), text.alias("text")),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format rows of ``conv_id``, ``part`` and a JSON ``record`` in any known layout, without a shuffle.

    Each output row has the two keys, the schema ``fingerprint`` and ``layout``, the ``formatted`` text, and
    ``loss_spans``: the zero-based ``start`` and the ``length``, in code points, of each text from a trained role.

    Records that are null, invalid JSON or in an unknown layout get null text and spans. Null and empty texts produce
    empty turns, and long texts are not truncated. Keys may be null or non-unique, duplicate rows are preserved, and
    other columns are ignored. Empty input produces empty output.
    """
    turn_suffix = f"{template.end}\n"

    def prepare_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.start), template.escape(turn["role"]), F.lit(template.body)
        )
        is_trained = turn["role"].isin(list(trained_roles))
        return F.struct(
            header.alias("head"),
            template.escape(turn["text"]).alias("text"),
            is_trained.alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        length = F.length(turn["text"])
        spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["trained"], spans).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(turn_suffix)).alias("at"), spans.alias("spans")
        )

    passthrough_columns = ("conv_id", "part", "fingerprint", "layout")
    normalized_df = normalize_turns(
        records_df.select("conv_id", "part", "record"), layouts
    )
    turns_df = select_once(
        normalized_df,
        *passthrough_columns,
        F.transform("turns", prepare_turn).alias("turns"),
    )
    rendered = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["text"], F.lit(turn_suffix))
    )
    initial = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    spans = F.aggregate("turns", initial, accumulate_spans)["spans"]
    return turns_df.select(
        *passthrough_columns,
        F.array_join(rendered, "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    turns_hash, loss_hash, counts = (
        sha256(),
        sha256(),
        dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0),
    )
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        counts = {name: total + part[name] for name, total in counts.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _digest_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in slice_batches(batches, "turns", _SLICE_BYTES)
        for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, lambda part: part["conv_id"])
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted text and hash each conversation's turns and the text under its loss mask, both unescaped.

    A turn is hashed as its role and its text, each followed by a newline. Parts are sorted ascending with nulls last,
    and ties are broken by their turns. Null IDs form one conversation, and unformatted records are skipped. SHA-256 is
    sequential, so a conversation's parts stream through a single task without all being loaded into memory at once.
    """
    text = F.col("formatted")
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(text.substr(span["start"] + 1, span["length"])),
    )
    parsed_df = select_once(
        formatted_df,
        F.col("conv_id").cast("long").alias("conv_id"),
        "part",
        template.parse(text).alias("turns"),
        F.array_join(loss_texts, "").alias("loss"),
        F.length(text).alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = parsed_df.where(F.col("turns").isNotNull()).withColumns(
        {
            "n_turns": F.size("turns"),
            "turns": F.array_join(lines, "").cast("binary"),
            "loss_chars": F.length("loss"),
            "loss": F.col("loss").cast("binary"),
        }
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part"), "turns"
    )
    return sorted_df.mapInArrow(
        _digest_sorted_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )
