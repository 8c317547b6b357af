"""Formats conversations for training, placing each tool result directly after its call.

A message has `conv_id`, `turn`, `role` and `text`. Assistant messages may have `tool_calls`, each with
an `id`, `name`, JSON `arguments` and the call IDs it `depends_on`. A message with role "tool" is a result
and references its call by `tool_call_id`. Calls and results are joined on these IDs, so no task needs
to hold a whole conversation in memory.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from idloom.functions.frames import aggregate, with_sql_columns
from idloom.llm.batches import Columns, flat_map_batches
from idloom.llm.json_values import (
    Schema,
    canonical_json,
    check_schema,
    parse_strict_json,
    iter_violations,
)
from idloom.operators.numbering import add_row_numbers
from idloom.operators.skew import salted_join
from idloom.sources.workspace import materialize, releasing_shuffles

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_ENTRY_SCHEMA = "step int, kind string, call_id string, needs array<string>, json string, faults array<string>"
# Sort order of entries before results are moved. Struct keys also make joins on conversation ID null-safe.
_SORT_KEY_SQL = "named_struct('unnumbered', turn IS NULL, 'turn', turn, 'message', message, 'step', step)"
_CALL_KEY_SQL = "named_struct('conv_id', conv_id, 'call_id', {})"


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per entry: `conv_id`, zero-based `position`, `turn`, `kind`, `call_id`, `json`, `faults`.

    An entry is a "message", a "call" or a "result", serialised as canonical JSON. Each message is followed
    by its calls in dependency order (ties keep input order), and each call by its result. `tools` maps tool
    names to argument JSON Schemas. Invalid entries are kept, with their validation errors in `faults`:

    - on a call: "missing_id", "duplicate_id" (results link to the first call with that ID), "unanswered",
      "unknown_tool", "malformed_arguments" (kept as text), "invalid_arguments ...", "cyclic_dependency"
      (such calls sort last) and "unknown_dependency" (no earlier message contains that call);
    - on a result: "orphan_result" (kept at its original turn), "early_result" and "duplicate_result";
    - on a message: "missing_role".

    Input rows are deduplicated. Ties on turn are broken by content hash, null turns sort last, and messages
    with a null `conv_id` form one conversation. Null text is treated as empty. The two tool columns are
    optional, extra columns are ignored, and empty input produces an empty result.
    """
    for schema in tools.values():
        check_schema(schema)
    with releasing_shuffles(messages.sparkSession):
        entries = with_sql_columns(
            materialize(_explode_messages(messages, tools)),
            place=_SORT_KEY_SQL,
            link=_CALL_KEY_SQL.format("call_id"),
        )
        with_call_id = entries.filter("call_id IS NOT NULL")
        min_sort_key_sql = "min(place) FILTER (WHERE kind = '{}')".format
        call_lookup = aggregate(
            with_call_id,
            ["link"],
            call=min_sort_key_sql("call"),
            result=min_sort_key_sql("result"),
        )
        call_lookup = materialize(call_lookup).hint("shuffle_hash")

        deps = with_call_id.selectExpr("conv_id", "place", "explode(needs) AS needed")
        joined_deps = salted_join(
            with_sql_columns(deps, link=_CALL_KEY_SQL.format("needed")),
            call_lookup,
            ["link"],
            "left",
        )
        unmet_deps = joined_deps.filter("call IS NULL OR call > place").selectExpr(
            "struct(conv_id, place) AS entry", "true AS unmet"
        )
        linked = with_sql_columns(
            salted_join(with_call_id, call_lookup, ["link"]),
            entry="struct(conv_id, place)",
        )
        linked = linked.join(unmet_deps.distinct(), "entry", "left")
        linked = linked.unionByName(
            entries.filter("call_id IS NULL"), allowMissingColumns=True
        )
        validated = linked.selectExpr(
            "conv_id",
            "turn",
            "kind",
            "call_id",
            "json",
            "place",
            "if(kind = 'result', coalesce(call, place), place) AS anchor",
            """concat(faults, array_compact(array(
                if(kind = 'call' AND place <> call, 'duplicate_id', NULL),
                if(kind = 'call' AND (result IS NULL OR place <> call), 'unanswered', NULL),
                if(unmet, 'unknown_dependency', NULL),
                if(kind = 'result' AND call IS NULL, 'orphan_result', NULL),
                if(kind = 'result' AND turn < call.turn, 'early_result', NULL),
                if(kind = 'result' AND place <> result, 'duplicate_result', NULL)
            ))) AS faults""",
        )
        validated = materialize(validated)
    numbered = with_sql_columns(
        add_row_numbers(validated, ["conv_id", "anchor", "kind", "place"], "number"),
        owner="struct(conv_id)",
    )
    with_offsets = salted_join(
        numbered, aggregate(numbered, ["owner"], first_number="min(number)"), ["owner"]
    )
    return with_offsets.selectExpr(
        "conv_id",
        "number - first_number AS position",
        "turn",
        "kind",
        "call_id",
        "json",
        "faults",
    )


def build_transcripts(entries: DataFrame, part_entries: int = 256) -> DataFrame:
    """Aggregate linked entries into canonical JSON arrays.

    Returns `conv_id`, zero-based `part`, `n_entries`, `n_calls`, `faults` and `json`. Conversations with
    more than `part_entries` entries are split into multiple parts to bound row size.
    """
    return aggregate(
        with_sql_columns(entries, part=f"position div {part_entries}"),
        ["conv_id", "part"],
        n_entries="count(*)",
        n_calls="count_if(kind = 'call')",
        faults="sort_array(array_distinct(flatten(collect_list(faults))))",
        json="concat('[', array_join(sort_array(collect_list(struct(position, json))).json, ','), ']')",
    )


def _explode_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Explode each message into entries, recording validation errors detectable from that message alone."""
    for name, data_type in (
        ("tool_calls", TOOL_CALLS_TYPE),
        ("tool_call_id", "string"),
    ):
        if name not in messages.columns:
            messages = messages.withColumn(name, lit(None).cast(data_type))
    deduplicated = messages.selectExpr(
        "coalesce(string(text), '') AS text",
        "string(role) AS role",
        "tool_calls",
        "string(tool_call_id) AS answers",
        "conv_id",
        "bigint(turn) AS turn",
    ).distinct()
    hashed = with_sql_columns(
        deduplicated,
        message="xxhash64(to_json(struct(text, role, tool_calls, answers)))",
    )
    schema = f"conv_id {dict(deduplicated.dtypes)['conv_id']}, turn long, message long, {_ENTRY_SCHEMA}"
    return flat_map_batches(hashed, partial(_split_messages, dict(tools)), schema)


def _split_messages(
    tools: Mapping[str, Schema], *columns: pa.Array
) -> Iterator[Columns]:
    messages = zip(*(column.to_pylist() for column in columns[:4]))
    rows = [
        (i, step, *entry)
        for i, message in enumerate(messages)
        for step, entry in enumerate(_split_message(tools, *message))
    ]
    source_idx, *entry_columns = map(list, zip(*rows))
    yield *(column.take(source_idx) for column in columns[4:]), *entry_columns


def _split_message(
    tools: Mapping[str, Schema],
    text: str,
    role: str | None,
    calls: list | None,
    tool_call_id: str | None,
) -> Iterator[tuple]:
    if role == "tool":
        yield "result", tool_call_id, [], canonical_json(
            {"type": "result", "call_id": tool_call_id, "content": text}
        ), []
    else:
        entry = {"type": "message", "role": role, "content": text}
        yield "message", None, [], canonical_json(entry), (
            [] if role else ["missing_role"]
        )
    calls = [call for call in calls or () if call is not None]
    local_call_ids = {call["id"] for call in calls}
    for call, is_cyclic in _topological_sort(calls):
        arguments, errors = _validate_arguments(
            call["arguments"], tools.get(call["name"])
        )
        errors += ["missing_id"] * (call["id"] is None) + [
            "cyclic_dependency"
        ] * is_cyclic
        deps = sorted(_get_dependencies(call))
        entry = {
            "type": "call",
            "id": call["id"],
            "name": call["name"],
            "arguments": arguments,
            "depends_on": deps,
        }
        yield "call", call["id"], [
            dep for dep in deps if dep not in local_call_ids
        ], canonical_json(entry), errors


def _topological_sort(calls: list[dict]) -> Iterator[tuple[dict, bool]]:
    """Sort calls with Kahn's algorithm, breaking ties by input order. Calls blocked by a cycle come last, flagged True."""
    first_index_by_id = {call["id"]: i for i, call in reversed(list(enumerate(calls)))}
    dependants: list[list[int]] = [[] for _ in calls]
    in_degree = [0] * len(calls)
    for i, call in enumerate(calls):
        for dep in _get_dependencies(call) & first_index_by_id.keys():
            dependants[first_index_by_id[dep]].append(i)
            in_degree[i] += 1
    ready = [i for i, n in enumerate(in_degree) if not n]
    while ready:
        current = heappop(ready)
        yield calls[current], False
        for i in dependants[current]:
            in_degree[i] -= 1
            if not in_degree[i]:
                heappush(ready, i)
    yield from ((call, True) for call, n in zip(calls, in_degree) if n)


def _get_dependencies(call: dict) -> set[str]:
    return set(call.get("depends_on") or ()) - {None}


def _validate_arguments(
    raw_arguments: str | None, schema: Schema | None
) -> tuple[object, list[str]]:
    errors = ["unknown_tool"] if schema is None else []
    try:
        arguments = parse_strict_json(raw_arguments or "{}")
    except ValueError:
        return raw_arguments, [*errors, "malformed_arguments"]
    return arguments, errors or [
        f"invalid_arguments {violation}"
        for violation in iter_violations(arguments, schema)
    ]
