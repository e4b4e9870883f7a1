"""Test linking tool calls to their results. All conversations are synthetic test data."""

from __future__ import annotations

import json
import random

import pytest

from tests.llm.support import add_conflicting_columns, create_df
from tillhouse.llm.json_values import (
    canonical_json,
    parse_json,
    require_supported_schema,
    find_violations,
)
from tillhouse.llm.tool_calls import (
    TOOL_CALLS_TYPE,
    link_tool_calls,
    topological_order,
    build_transcripts,
)

MESSAGES_SCHEMA = f"conv_id bigint, turn int, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "any": True,
    "count": {"properties": {"n": {"type": "integer"}}, "required": ["n"]},
}


def make_text_message(text: str | None, role: str | None = "user") -> tuple:
    return role, text, None, None


def make_tool_call_message(*tool_calls: tuple | None) -> tuple:
    return "assistant", None, list(tool_calls), None


def make_tool_call(call_id: str | None, *dependencies: str) -> tuple:
    return (
        call_id,
        "any",
        json.dumps({"inputs": [{"$result": dep} for dep in dependencies]}),
    )


def result(call_id: str | None, text: str = "ok") -> tuple:
    return "tool", text, None, call_id


def make_conversation(conv_id: int | None, *messages: tuple) -> list[tuple]:
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


INVALID_CASES = [
    ([make_tool_call_message(make_tool_call("a"))], ["a: missing_result"]),
    ([result("a")], ["a: orphan_result"]),
    (
        [
            make_tool_call_message(make_tool_call("a")),
            result("a"),
            result("a", "again"),
        ],
        ["a: duplicate_result"],
    ),
    (
        [
            make_tool_call_message(make_tool_call("a")),
            result("a"),
            make_tool_call_message(make_tool_call("a")),
        ],
        ["a: duplicate_id"],
    ),
    (
        [make_tool_call_message(make_tool_call("a", "a")), result("a")],
        ["a: cyclic_dependency"],
    ),
    (
        [make_tool_call_message(make_tool_call("a", "z")), result("a")],
        ["z: unresolved_reference"],
    ),
    (
        [
            make_tool_call_message(make_tool_call("a", "b")),
            make_tool_call_message(make_tool_call("b")),
            *map(result, "ab"),
        ],
        ["b: unresolved_reference"],
    ),
    ([make_tool_call_message(("a", "other", "{}")), result("a")], ["a: unknown_tool"]),
    (
        [make_tool_call_message(("a", "count", '{"n":')), result("a")],
        ["a: malformed_arguments"],
    ),
    (
        [make_tool_call_message(("a", "count", '{"n":"1"}')), result("a")],
        ["a: invalid_arguments $.n type"],
    ),
    (
        [make_tool_call_message(("a", "count", None)), result("a")],
        ["a: invalid_arguments $.n required"],
    ),
    (
        [make_tool_call_message(None), result(None)],
        ["?: missing_id", "?: unknown_tool", "?: missing_id"],
    ),
]


@pytest.fixture(scope="module")
def linked(spark) -> dict:
    unordered_calls = make_tool_call_message(
        make_tool_call("c", "b", "a"),
        make_tool_call("b", "a"),
        make_tool_call("d"),
        make_tool_call("a"),
    )
    later_messages = [result("c"), make_text_message("wait"), result("b"), result("a")]
    rows = make_conversation(
        100, make_text_message("go"), result("d"), unordered_calls, *later_messages
    )
    rows += (
        make_conversation(
            101,
            make_tool_call_message(("a", "count", '{ "z": "\\u00e9\\n", "n": 1.0e1 }')),
            result("a"),
        )
        * 2
    )
    rows += [
        (None, None, *make_text_message(None, None)),
        *make_conversation(
            None, result("a"), make_tool_call_message(make_tool_call("a"))
        ),
    ]
    rows += [(102, 1, *make_text_message(text)) for text in ("", "tie", "x" * 300_000)]
    rows += [
        row
        for conv_id, (case_messages, _) in enumerate(INVALID_CASES)
        for row in make_conversation(conv_id, *case_messages)
    ]
    random.Random(20).shuffle(rows)
    messages_df = add_conflicting_columns(
        create_df(spark, rows, MESSAGES_SCHEMA), "digest json position key errors"
    )
    return {
        row.conv_id: row
        for row in build_transcripts(link_tool_calls(messages_df, TOOLS)).collect()
    }


def test_calls_follow_dependencies_and_results_follow_calls(linked):
    messages = json.loads(linked[100].json)["messages"]
    assert [call["id"] for call in messages[1]["tool_calls"]] == list("dabc")
    order = [message.get("tool_call_id", message["content"]) for message in messages]
    assert order == ["go", None, *"dabc", "wait"] and linked[100].valid


def test_json_is_canonical_and_rows_are_deduplicated(linked):
    assert linked[101].json == (
        '{"messages":[{"content":null,"role":"assistant","tool_calls":'
        '[{"arguments":{"n":10,"z":"é\\n"},"id":"a","name":"count"}]},'
        '{"content":"ok","role":"tool","tool_call_id":"a"}]}'
    )
    assert all(
        canonical_json(parse_json(row.json)) == row.json for row in linked.values()
    )


def test_preserves_nulls_tied_turns_and_long_texts(linked):
    roles = [message["role"] for message in json.loads(linked[None].json)["messages"]]
    assert roles == ["assistant", "tool", None] and linked[None].valid
    assert linked[102].n_messages == 3 and len(linked[102].json) > 300_000


@pytest.mark.parametrize("number", range(len(INVALID_CASES)))
def test_reports_errors_without_dropping_messages(linked, number):
    (messages, errors), transcript = INVALID_CASES[number], linked[number]
    assert (transcript.n_messages, transcript.errors, transcript.valid) == (
        len(messages),
        errors,
        False,
    )


def test_long_conversation_is_split_into_ordered_parts(spark, no_broadcast):
    call_ids = [f"id{i}" for i in range(1500)]
    call_messages = [
        make_tool_call_message(make_tool_call(call_id, *call_ids[max(i - 1, 0) : i]))
        for i, call_id in enumerate(call_ids)
    ]
    messages_df = create_df(
        spark,
        make_conversation(1, *call_messages, *map(result, reversed(call_ids))),
        MESSAGES_SCHEMA,
    )
    parts = sorted(
        build_transcripts(
            link_tool_calls(messages_df, TOOLS), messages_per_part=500
        ).collect()
    )
    assert [(row.part, row.n_calls) for row in parts if row.valid] == [
        (n, 250) for n in range(6)
    ]
    ordered_messages = [
        message for row in parts for message in json.loads(row.json)["messages"]
    ]
    assert [message["tool_call_id"] for message in ordered_messages[1::2]] == call_ids


def test_empty_log_without_tool_columns(spark):
    messages_df = create_df(spark, [], MESSAGES_SCHEMA).drop(
        "tool_calls", "tool_call_id"
    )
    assert build_transcripts(link_tool_calls(messages_df, {})).collect() == []


def test_topological_order_places_nodes_after_dependencies():
    rng = random.Random(21)
    valid_order = rng.sample(range(200), 200)
    dependencies = [
        set(rng.sample(valid_order[:i], min(i, 3)))
        for i in map(valid_order.index, range(200))
    ]
    positions = {node: i for i, node in enumerate(topological_order(dependencies))}
    assert all(
        positions[dep] < positions[node]
        for node in range(200)
        for dep in dependencies[node]
    )
    assert topological_order([{1}, {0}, {1}, set()]) == [3]


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 5000, "{'a'}"],
    ids=range(6),
)
def test_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        ({"type": "integer"}, "2.0", "true"),
        ({"type": ["string", "null"]}, "null", "0"),
        ({"enum": [1.0, "a"]}, "1", "true"),
        ({"const": {"a": [1]}}, '{"a":[1]}', '{"a":[2]}'),
        ({"minimum": 1, "exclusiveMaximum": 3}, "1", "3"),
        ({"maxLength": 1, "pattern": "^[a😀]"}, '"😀"', '"b"'),
        ({"items": {"type": "number"}, "minItems": 1}, "[0.5]", '[1,"a"]'),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            '{"a":1}',
            '{"b":1}',
        ),
        ({"anyOf": [{"type": "string"}, {"minimum": 5}]}, "7", "4"),
    ],
)
def test_schema_keywords(schema, good, bad):
    require_supported_schema(schema)
    assert not list(find_violations(parse_json(good), schema))
    assert len(list(find_violations(parse_json(bad), schema))) == 1


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"oneOf": []}}})
