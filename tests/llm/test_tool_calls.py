"""Test tool call linking, ordering and validation on synthetic conversations."""

import json

import pytest

from idloom.functions.frames import create_local_df
from idloom.llm.json_values import (
    canonical_json,
    check_schema,
    parse_strict_json,
    iter_violations,
)
from idloom.llm.tool_calls import TOOL_CALLS_TYPE, link_tool_calls, build_transcripts

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {"n": {"type": "integer", "minimum": 0}},
    "additionalProperties": False,
}


def make_tool_call(call_id, *depends_on, name="add", arguments='{"n": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def collect_linked_entries(spark, rows):
    entries_df = link_tool_calls(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), {"add": ADD_TOOL_SCHEMA}
    )
    return entries_df.orderBy("conv_id", "position").collect()


def test_results_follow_their_calls_in_dependency_order(spark, as_on_a_cluster):
    rows = [
        (1, 0, "user", "é\n", None, None),
        (
            1,
            1,
            "assistant",
            None,
            [
                make_tool_call("c", "b", "a"),
                make_tool_call("b", "a"),
                make_tool_call("z"),
                make_tool_call("a", arguments='{ "n" : 2e0 }'),
            ],
            None,
        ),
        *(
            (1, turn, "tool", call_id, None, call_id)
            for turn, call_id in [(2, "c"), (3, "a"), (6, "b"), (5, "z"), (8, "d")]
        ),
        (1, 4, "assistant", "more", [make_tool_call("d", "c")], None),
        (2, 0, "assistant", "", [make_tool_call("a")], None),
        (2, 1, "tool", "other", None, "a"),
    ]
    entries = collect_linked_entries(spark, rows + rows[:4])
    entry_order = " ".join(row.kind[0] + (row.call_id or "") for row in entries)
    assert entry_order == "m m cz rz ca ra cb rb cc rc m cd rd m ca ra"
    assert [row.position for row in entries] == [*range(13), *range(3)]
    assert not any(row.faults for row in entries)
    assert entries[0].json == '{"content":"é\\n","role":"user","type":"message"}'
    assert (
        entries[4].json
        == '{"arguments":{"n":2},"depends_on":[],"id":"a","name":"add","type":"call"}'
    )


def test_reports_all_validation_errors_without_dropping_entries(spark):
    calls = [
        make_tool_call("loop", "loop"),
        make_tool_call("a", name="subtract"),
        make_tool_call("b", arguments='{"n": 1, "n": 2}'),
        make_tool_call("c", arguments='{"n": -1, "m": 0}'),
        make_tool_call("d", "later", "never"),
        make_tool_call(None),
        None,
    ]
    rows = [
        (None, 0, "tool", "", None, "a"),
        (None, 1, "assistant", "", calls, None),
        *(
            (None, 2 + i, "tool", "", None, call_id)
            for i, call_id in enumerate(["b", "c", "c", "loop", "lost", None])
        ),
        (
            None,
            9,
            "assistant",
            "",
            [make_tool_call("later"), make_tool_call("a")],
            None,
        ),
        (None, None, None, None, None, None),
    ]
    assert [
        (row.kind, row.call_id, row.faults)
        for row in collect_linked_entries(spark, rows)
    ] == [
        ("message", None, []),
        ("call", "a", ["unknown_tool"]),
        ("result", "a", ["early_result"]),
        ("call", "b", ["malformed_arguments"]),
        ("result", "b", []),
        (
            "call",
            "c",
            ["invalid_arguments $.m: not allowed", "invalid_arguments $.n: minimum"],
        ),
        ("result", "c", []),
        ("result", "c", ["duplicate_result"]),
        ("call", "d", ["unanswered", "unknown_dependency"]),
        ("call", None, ["missing_id", "unanswered"]),
        ("call", "loop", ["cyclic_dependency"]),
        ("result", "loop", []),
        ("result", "lost", ["orphan_result"]),
        ("result", None, ["orphan_result"]),
        ("message", None, []),
        ("call", "later", ["unanswered"]),
        ("call", "a", ["duplicate_id", "unanswered"]),
        ("message", None, ["missing_role"]),
    ]


def test_long_text_only_conversation_is_chunked_without_data_loss(
    spark, as_on_a_cluster
):
    rows = [("chat", i // 2, "user", str(i), "clash", 1) for i in range(1000)]
    messages_df = create_local_df(
        spark,
        rows,
        "conv_id string, turn int, role string, text string, json string, position int",
    )
    transcripts = [
        build_transcripts(link_tool_calls(messages_df.repartition(n), {}), 300)
        .orderBy("part")
        .collect()
        for n in (1, 5)
    ]
    assert transcripts[0] == transcripts[1] and [
        part.n_entries for part in transcripts[0]
    ] == [300, 300, 300, 100]
    message_indices = [
        int(entry["content"])
        for part in transcripts[0]
        for entry in json.loads(part.json)
    ]
    assert sorted(message_indices) == list(range(1000)) and [
        i // 2 for i in message_indices
    ] == [i // 2 for i in range(1000)]


def test_empty_input_returns_no_transcripts(spark):
    assert (
        build_transcripts(
            link_tool_calls(spark.createDataFrame([], MESSAGES_SCHEMA), {})
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "text",
    ["", "{", "NaN", "1e999", '"\\ud800"', "[" * 100_000, '{"a": 1, "a": 1}'],
    ids=range(7),
)
def test_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


def test_equal_values_have_same_canonical_json():
    json_strings = (
        '{"b": [1.0, 0.50, -0.0], "a": "\\u00e9"}',
        '{ "a":"é","b":[1,5e-1,0] }',
    )
    assert {canonical_json(parse_strict_json(text)) for text in json_strings} == {
        '{"a":"é","b":[1,0.5,0]}'
    }


def test_json_schema_keyword_validation():
    schema = {
        "required": ["absent"],
        "properties": {
            "flag": {"type": ["integer", "null"], "enum": [1]},
            "list": {
                "maxItems": 1,
                "items": {"anyOf": [{"type": "number"}, {"const": "x"}]},
            },
            "word": {"pattern": "^a", "minLength": 2, "exclusiveMaximum": 0},
        },
    }
    assert list(
        iter_violations(
            {"flag": True, "list": [1.5, "x", "y"], "word": "b", "more": 1}, schema
        )
    ) == [
        "$.absent: required",
        "$.flag: enum",
        "$.flag: type",
        "$.list: maxItems",
        "$.list[2]: anyOf",
        "$.word: minLength",
        "$.word: pattern",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
