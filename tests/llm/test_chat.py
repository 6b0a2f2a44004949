"""Tests for chat layouts, escaping and loss masking. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tilth.llm.chat import ChatTemplate, compute_conversation_digests, format_chats
from tilth.llm.chat_layouts import (
    Layout,
    TurnRule,
    normalize_turns,
    collect_field_paths,
    build_schema_catalog,
)

RECORD_SCHEMA = "conv_id long, part long, record string"


def make_messages_json(*turns):
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def digest(number, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        number,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_field_paths_ignore_values_key_order_and_list_lengths():
    record = {"b": [{"x": 1}, {"x": None, "y": [2]}], "a": "t"}
    assert collect_field_paths(record) == {"a", "b", "b[]", "b[].x", "b[].y", "b[].y[]"}


def test_all_layouts_normalize_to_same_turns(spark):
    system = "Be brief."
    user = "Add:\n\n1 2"
    reply = "3"
    prompt_messages = [
        {"role": "system", "content": system},
        {"role": "user", "content": user},
    ]
    assistant_message = {
        "role": "assistant",
        "content": [{"type": "text", "text": reply}],
    }
    speaker_messages = [{"from": "human", "value": user}, {"from": "gpt", "value": 3}]
    records = [
        ("messages", {"messages": [*prompt_messages, assistant_message]}),
        (
            "messages",
            {
                "system": system,
                "messages": [prompt_messages[1], assistant_message],
                "id": 5,
            },
        ),
        ("message_list", [*prompt_messages, assistant_message]),
        ("conversation", {"conversation": [*prompt_messages, assistant_message]}),
        ("conversations", {"conversations": [*prompt_messages, assistant_message]}),
        ("speakers", {"system": system, "conversations": speaker_messages}),
        (
            "prompt_messages",
            {"prompt": prompt_messages, "completion": [assistant_message]},
        ),
        (
            "instruction",
            {"system": system, "instruction": "Add:", "input": "1 2", "output": reply},
        ),
        (
            "instruction",
            {"output": reply, "input": "", "instruction": user, "system": system},
        ),
        ("prompt", {"system": system, "prompt": user, "response": reply}),
        ("question", {"system_prompt": system, "question": user, "answer": reply}),
    ]
    parts = [
        {"role": "user", "parts": [{"text": user}]},
        {"role": "model", "parts": [{"text": reply}]},
    ]
    records.append(("parts", {"system": system, "contents": parts}))
    normalized_df = normalize_turns(
        make_df(
            spark,
            RECORD_SCHEMA,
            [(i, 0, json.dumps(r)) for i, (_, r) in enumerate(records)],
        )
    )
    rows = normalized_df.orderBy("conv_id").collect()
    assert [row.layout for row in rows] == [name for name, _ in records]
    assert all(
        row.turns == [("system", system), ("user", user), ("assistant", reply)]
        for row in rows
    )
    assert_rows_equal(
        build_schema_catalog(normalized_df)
        .filter("records > 1")
        .select("layout", "records"),
        [("instruction", 2)],
    )


def test_preserves_history_and_tool_calls(spark):
    tool_call = {"name": "soil_ph", "arguments": {"field": "é"}}
    call_json = json.dumps(tool_call, ensure_ascii=False)
    history = [["a", "b"], ["c", None]]
    tool_call_message = {
        "role": "assistant",
        "content": None,
        "tool_calls": [{"id": "1", "function": tool_call}] * 2,
    }
    expected_turns = list(zip(["user", "assistant"] * 3, ["a", "b", "c", "", "e", "f"]))
    cases = [
        ({"instruction": "e", "output": "f", "history": history}, expected_turns),
        ({"prompt": "e", "response": "f", "history": history}, expected_turns),
        (
            {"messages": [tool_call_message]},
            [("assistant", f"{call_json}\n{call_json}")],
        ),
        (
            {"contents": [{"role": "model", "parts": [{"functionCall": tool_call}]}]},
            [("assistant", call_json)],
        ),
        (
            [{"role": "assistant", "content": "Wait.", "function_call": tool_call}],
            [("assistant", f"Wait.\n{call_json}")],
        ),
    ]
    normalized_df = normalize_turns(
        make_df(
            spark,
            RECORD_SCHEMA,
            [(i, 0, json.dumps(r)) for i, (r, _) in enumerate(cases)],
        )
    )
    assert [row.turns for row in sorted(normalized_df.collect())] == [
        turns for _, turns in cases
    ]


def test_supports_declarative_custom_layout(spark):
    layout = Layout(
        "log",
        ["data.log[].who"],
        [TurnRule("who", ["said.text"], "data.log[]")],
        {"B": "assistant"},
    )
    log = [
        {"who": "A", "said": {"text": "\U0001f331"}},
        {"who": "B", "said": {"text": "\\"}},
    ]
    record = json.dumps({"data": {"log": log}})
    [row] = format_chats(
        make_df(spark, RECORD_SCHEMA, [(1, 0, record)]), layouts=[layout]
    ).collect()
    assert (
        row.formatted
        == "<turn>A<text>\U0001f331</turn>\n<turn>assistant<text>\\0</turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["\\0"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|open|>", "<|sep|>", "<|close|>")]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(2)
    fragments = [
        template.start,
        template.body,
        template.end,
        *"\\0123<>\n\r",
        "turn>",
        "</",
        "assistant",
        "\U0001f331",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    formatted_df = format_chats(
        make_df(
            spark,
            RECORD_SCHEMA,
            [(i, 0, make_messages_json(*t)) for i, t in enumerate(chats)],
        ),
        template,
    )
    assert all(row.formatted.count(template.end) == 4 for row in formatted_df.collect())
    assert_rows_equal(
        compute_conversation_digests(formatted_df, template).drop("formatted_chars"),
        map(digest, range(200), chats),
    )


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(start="###")


def test_handles_edge_case_records(spark):
    long_turn = ("assistant", "long </turn> " * 100_000)
    duplicate_row = (4, 0, make_messages_json(("assistant", "again")))
    rows = [
        (1, None, make_messages_json(("user", "last"))),
        (1, 5, make_messages_json(("user", "b"))),
        (1, 5, make_messages_json(("user", "a"))),
    ]
    rows += [
        (None, 0, make_messages_json((None, None), ("assistant", ""))),
        (3, 0, make_messages_json(long_turn)),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (5, 0, record) for record in (None, "", "{", "[" * 100_000, "7", '{"other": 1}')
    ]
    records_df = with_conflicting_columns(
        make_df(spark, RECORD_SCHEMA, rows)
    ).withColumns({"turns": F.lit(1), "layout": F.lit(2)})
    formatted_df = format_chats(records_df.repartition(3))
    assert_rows_equal(
        formatted_df.filter("conv_id = 5").select("layout", "formatted", "loss_spans"),
        [(None,) * 3] * 6,
    )
    expected = [
        digest(1, [("user", "a"), ("user", "b"), ("user", "last")]),
        digest(None, [("", ""), ("assistant", "")]),
        digest(3, [long_turn]),
        digest(4, [("assistant", "again")] * 2),
    ]
    assert_rows_equal(
        compute_conversation_digests(formatted_df).drop("formatted_chars"), expected
    )
    assert compute_conversation_digests(format_chats(records_df.limit(0))).isEmpty()


def test_handles_conversation_spanning_multiple_batches(spark):
    turns = [(("user", "assistant")[i % 2], str(i)) for i in range(25_000)]
    records_df = make_df(
        spark,
        RECORD_SCHEMA,
        [(1, part, make_messages_json(turn)) for part, turn in enumerate(turns)],
    ).repartition(4)
    expected_length = sum(
        len(role + text) + len("<turn><text></turn>\n") for role, text in turns
    )
    assert_rows_equal(
        compute_conversation_digests(format_chats(records_df)),
        [(*digest(1, turns), expected_length)],
    )
