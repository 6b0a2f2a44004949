"""Normalize chat records to canonical turns, selecting each record's layout by its schema fingerprint.

A path identifies a nested field, with ``[]`` for list items: ``messages[].role``. The empty path refers to the value
itself. The fingerprint is a hash of all paths in a record. The layout is resolved the first time a fingerprint is seen
and cached for later records.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CONVERTED_RECORD_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS_TYPE}
)
_PATH_SEGMENT_PATTERN = re.compile(r"\[\]|[^.\[]+")


@dataclass(frozen=True)
class TurnRule:
    """Rule for extracting turns from a record. A turn's text is the values at ``text``, joined by ``separator``.

    If ``each`` is set, every item at that path is a turn, and ``role`` and ``text`` are paths relative to the item.
    Otherwise ``role`` is a literal, and the rule yields one turn unless all text fields are null or missing. Items
    without a role cycle through ``alternating``. Objects at the ``calls`` paths are appended to the text as JSON lines.
    """

    role: str
    text: Sequence[str]
    each: str | None = None
    separator: str = ""
    alternating: Sequence[str] = ("",)
    calls: Sequence[str] = ()


@dataclass(frozen=True)
class Layout:
    """A family of schemas, defined by required paths, turn extraction rules and a mapping to canonical role names."""

    name: str
    requires: Sequence[str]
    rules: Sequence[TurnRule]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_RULE = TurnRule("system", ["system", "system[].text", "system_prompt"])
_CONTENT_PATHS = ("content", "content[]", "content[].text")
_make_message_rule = partial(
    TurnRule, "role", _CONTENT_PATHS, calls=["tool_calls[].function", "function_call"]
)
_HISTORY_RULE = TurnRule(
    "role", [""], each="history[][]", alternating=["user", "assistant"]
)

LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role"],
        [_SYSTEM_RULE, _make_message_rule(each="messages[]")],
    ),
    Layout("message_list", ["[].role"], [_make_message_rule(each="[]")]),
    Layout(
        "speakers",
        ["conversations[].from"],
        [_SYSTEM_RULE, TurnRule("from", ["value"], each="conversations[]")],
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "parts",
        ["contents[].parts"],
        [
            _SYSTEM_RULE,
            TurnRule(
                "role",
                ["parts[].text"],
                each="contents[]",
                calls=["parts[].functionCall"],
            ),
        ],
        {"model": "assistant"},
    ),
    Layout(
        "prompt_messages",
        ["prompt[].role", "completion"],
        [_make_message_rule(each="prompt[]"), _make_message_rule(each="completion[]")],
    ),
    *[
        Layout(
            name,
            [f"{name}[].role", f"{name}[].content"],
            [_SYSTEM_RULE, _make_message_rule(each=f"{name}[]")],
        )
        for name in ("conversation", "conversations")
    ],
    Layout(
        "instruction",
        ["instruction"],
        [
            _SYSTEM_RULE,
            _HISTORY_RULE,
            TurnRule("user", ["instruction", "input", "context"], separator="\n\n"),
            TurnRule("assistant", ["output", "response"], separator="\n\n"),
        ],
    ),
    Layout(
        "prompt",
        ["prompt"],
        [
            _SYSTEM_RULE,
            _HISTORY_RULE,
            TurnRule("user", ["prompt"]),
            TurnRule("assistant", ["completion", "response"], separator="\n\n"),
        ],
    ),
    Layout(
        "question",
        ["question"],
        [
            _SYSTEM_RULE,
            TurnRule("user", ["question"]),
            TurnRule("assistant", ["answer"]),
        ],
    ),
)


def collect_field_paths(value: Any, prefix: str = "") -> set[str]:
    """Return the paths of all nested fields, including null ones, regardless of key order and list length."""
    if isinstance(value, dict):
        children = [
            (f"{prefix}.{name}" if prefix else name, child)
            for name, child in value.items()
        ]
    else:
        children = (
            [(f"{prefix}[]", child) for child in value]
            if isinstance(value, list)
            else []
        )
    return {
        field_path
        for path, child in children
        for field_path in (path, *collect_field_paths(child, path))
    }


def _get_path_values(record: Any, path: str) -> list[Any]:
    values = [record]
    for segment in _PATH_SEGMENT_PATTERN.findall(path):
        if segment == "[]":
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
        else:
            values = [
                value[segment]
                for value in values
                if isinstance(value, dict) and segment in value
            ]
        if not values:
            break
    return values


def _to_text(value: Any) -> str:
    """Return strings as is and other values as JSON, replacing lone surrogates (invalid in UTF-8) with ``?``."""
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text.encode(errors="replace").decode()


def _extract_texts(
    record: Any, paths: Sequence[str], types: tuple[type, ...] = (str, int, float)
) -> list[str]:
    return [
        _to_text(value)
        for path in paths
        for value in _get_path_values(record, path)
        if isinstance(value, types)
    ]


def _extract_turns(record: Any, layout: Layout) -> Iterator[dict[str, str]]:
    for rule in layout.rules:
        for index, item in enumerate(
            _get_path_values(record, rule.each) if rule.each else [record]
        ):
            texts = _extract_texts(item, rule.text)
            if texts or rule.each:
                role = (
                    "".join(_extract_texts(item, [rule.role]))
                    if rule.each
                    else rule.role
                )
                role = role or rule.alternating[index % len(rule.alternating)]
                lines = [
                    rule.separator.join(filter(None, texts)),
                    *_extract_texts(item, rule.calls, (dict,)),
                ]
                yield {
                    "role": layout.roles.get(role, role),
                    "text": "\n".join(filter(None, lines)),
                }


def _convert_record(
    text: str | None, layouts: Sequence[Layout], cache: dict[str, Layout | None]
) -> dict[str, Any]:
    try:
        record = json.loads(text or "")
        paths = collect_field_paths(record)
    except (ValueError, RecursionError):
        return {}
    fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())
    if fingerprint not in cache:
        cache[fingerprint] = next(
            (layout for layout in layouts if paths.issuperset(layout.requires)), None
        )
    if layout := cache[fingerprint]:
        return {
            "fingerprint": fingerprint,
            "layout": layout.name,
            "turns": list(_extract_turns(record, layout)),
        }
    return {"fingerprint": fingerprint}


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (``role`` and ``text`` structs) to rows with a JSON ``record``.

    The first layout whose required paths are all present is used. Records that match no layout are kept with null
    layout and turns; null or invalid JSON records also get a null fingerprint. A message's null text or role becomes an
    empty string. Records are converted individually, without truncation or deduplication. Existing columns with the
    three output names are overwritten.
    """

    @F.arrow_udf(from_arrow_type(_CONVERTED_RECORD_TYPE))
    def convert_records(texts: pa.Array) -> pa.Array:
        cache: dict[str, Layout | None] = {}
        return pa.array(
            [_convert_record(text.as_py(), layouts, cache) for text in texts],
            _CONVERTED_RECORD_TYPE,
        )

    converted = convert_records(F.col("record").cast("string"))
    return records_df.withColumns(
        {name: converted[name] for name in _CONVERTED_RECORD_TYPE.names}
    )


def build_schema_catalog(normalized_df: DataFrame) -> DataFrame:
    """List each fingerprint's layout, record count and shortest example, to find schemas that still need a layout."""
    example = F.min(F.struct(F.length("record"), "record"))["record"]
    return normalized_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("records"), example.alias("example")
    )
