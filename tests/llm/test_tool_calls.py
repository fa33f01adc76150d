"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoreloom.llm.tool_calls import format_tool_chats, topological_order
from scoreloom.llm.tool_schemas import (
    canonical_json,
    parse_strict_json,
    validate_schema_keywords,
    iter_violations,
)
from tests.comparing import make_df
from tests.llm.texts import with_clashes

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def call(call_id, x=1, name="add") -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': {'x': x}})}</tool_call>"


def result(call_id, content=0) -> str:
    return json.dumps({"tool_call_id": call_id, "content": content})


def formatted(spark, chats: dict, **options) -> list:
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    turns_df = with_clashes(make_df(spark, rows[::-1] + rows[:3], TURN_SCHEMA))
    return (
        format_tool_chats(turns_df, TOOLS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    turns = [
        (" User", "é?"),
        ("assistant", f"Wait.\n{call('b', {'$result': 'a'})}{call('a', 2.0)}"),
        ("tool", result("b", {"z": 1, "y": [1.50]})),
        ("assistant", "Done."),
        ("tool", result("a", 3)),
    ]
    (chat,) = formatted(spark, {1: turns})
    assert chat.chat == (
        '{"messages":[{"content":"é?","role":"user"},{"content":"Wait.","role":"assistant"},'
        '{"role":"assistant","tool_calls":[{"arguments":{"x":2},"id":"a","name":"add"}]},'
        '{"content":3,"role":"tool","tool_call_id":"a"},'
        '{"role":"assistant","tool_calls":[{"arguments":{"x":{"$result":"a"}},"id":"b","name":"add"}]},'
        '{"content":{"y":[1.5],"z":1},"role":"tool","tool_call_id":"b"},{"content":"Done.","role":"assistant"}]}'
    )
    assert (chat.n_messages, chat.n_calls, chat.valid, chat.problems) == (
        7,
        2,
        True,
        [],
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    call_turn = ("assistant", call("a"))
    result_turn = ("tool", result("a"))
    cases = {
        "unanswered_call: a": [call_turn],
        "result_without_call: a": [result_turn],
        "result_without_call": [("tool", "{broken")],
        "repeated_call_id: a": [call_turn, result_turn, call_turn],
        "repeated_result: a": [call_turn, result_turn, result_turn],
        "invalid_arguments: a: $.x breaks type": [
            ("assistant", call("a", True)),
            result_turn,
        ],
        "unknown_tool: a": [("assistant", call("a", name="other")), result_turn],
        "unknown_dependency: z": [
            ("assistant", call("a", {"$result": "z"})),
            result_turn,
        ],
        "circular_dependency": [
            ("assistant", call("a", {"$result": "a"})),
            result_turn,
        ],
        "malformed_call": [
            ("assistant", "<tool_call>" + "[" * 100_000),
            ("assistant", "<tool_call>[]</tool_call>"),
        ],
        "unknown_role": [(None, None), ("user", "word " * 500_000)],
    }
    chats = formatted(spark, dict(enumerate(cases.values())))
    assert [(chat.problems, chat.n_messages) for chat in chats] == [
        ([name], len(turns)) for name, turns in cases.items()
    ]
    assert all(
        canonical_json(json.loads(chat.chat)) == chat.chat and not chat.valid
        for chat in chats
    )


def test_splits_large_conversation_without_separating_calls_from_results(sliced):
    calls = [
        ("assistant", call(i, {"$result": str(i - 1)} if i else 0)) for i in range(150)
    ]
    chats = formatted(
        sliced, {1: [*calls, *(("tool", result(i)) for i in range(150))]}, part_turns=40
    )
    assert [(chat.part, chat.n_calls) for chat in chats if chat.valid] == [
        (0, 40),
        (1, 40),
        (2, 40),
        (3, 30),
    ]
    messages = [
        message for chat in chats for message in json.loads(chat.chat)["messages"]
    ]
    ids = [
        message.get("tool_call_id") or message["tool_calls"][0]["id"]
        for message in messages
    ]
    assert ids == [str(i // 2) for i in range(300)]


def test_resolves_dependencies_and_detects_cycles_across_parts(either):
    def make_turns(**dependencies: str | None) -> list[tuple]:
        calls = [
            ("assistant", call(call_id, {"$result": dependency} if dependency else 0))
            for call_id, dependency in dependencies.items()
        ]
        return [*calls, *(("tool", result(call_id)) for call_id in dependencies)]

    chats = {
        None: make_turns(a="b", b="d", c=None, d="g", e="a", f=None, g=None),
        1: make_turns(a="d", b=None, c=None, d="a"),
    }
    actual = []
    for chat in formatted(either, chats, part_turns=3):
        ids = [
            message.get("tool_call_id") or message["tool_calls"][0]["id"]
            for message in json.loads(chat.chat)["messages"]
        ]
        actual.append((chat.part, "".join(ids), chat.problems))
    assert actual[:3] == [(0, "cc", []), (1, "ff", []), (2, "ggddbbaaee", [])]
    assert actual[3:] == [(0, "bbcc", []), (1, "aadd", ["circular_dependency"])]


def test_handles_null_ids_null_and_tied_turns_and_empty_input(spark):
    turns_df = make_df(
        spark,
        [(None, None, "user", "last"), (None, 5, "user", "a"), (None, 5, "user", "b")],
        TURN_SCHEMA,
    )
    (chat,) = format_tool_chats(turns_df, {}).collect()
    *tied, last = (message["content"] for message in json.loads(chat.chat)["messages"])
    assert (chat.conv_id, sorted(tied), last) == (None, ["a", "b"], "last")
    assert format_tool_chats(turns_df.limit(0), TOOLS).isEmpty()


@given(
    st.permutations(range(7)),
    st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6))),
    st.booleans(),
)
def test_topological_order_includes_all_nodes_and_respects_acyclic_dependencies(
    ranks, edges, allow_cycles
):
    edges = [(a, b) for a, b in edges if allow_cycles or ranks[b] < ranks[a]]
    order, has_cycle = topological_order(
        [[b for a, b in edges if a == node] for node in range(7)]
    )
    assert sorted(order) == list(range(7)) and (allow_cycles or not has_cycle)
    assert has_cycle != all(order.index(b) < order.index(a) for a, b in edges)


def test_validates_schemas_recursively_and_rejects_unsupported_keywords():
    item_schema = {"type": ["integer", "null"], "maximum": 5}
    schema = {
        "properties": {"a": {"items": item_schema, "maxItems": 2}, "b": {"enum": [1]}},
        "additionalProperties": False,
    }
    assert list(
        iter_violations(
            parse_strict_json('{"a": [5.0, null, 6], "b": true, "c": 0}'),
            schema | {"required": ["d"]},
        )
    ) == [
        "$ breaks required",
        "$.a breaks maxItems",
        "$.a[2] breaks maximum",
        "$.b breaks enum",
        "$.c is not allowed",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        validate_schema_keywords({"properties": {"a": {"oneOf": []}}})


@pytest.mark.parametrize("text", ["NaN", "1e999", '"\\ud800"', "{} {}"])
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)
