"""Format chat logs with tool use as canonical JSON, linking each tool result to its call.

An assistant turn may contain calls, each written ``<tool_call>{"id": ..., "name": ..., "arguments": ...}</tool_call>``.
A turn with the role ``tool`` is a result, written ``{"tool_call_id": ..., "content": ...}``. Logs record both in
arrival order. In the output, each call follows the calls it depends on, and each result immediately follows its call.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.llm.tasks import make_text_udf, sanitize_text
from scoreloom.llm.tool_schemas import (
    canonical_json,
    parse_strict_json,
    get_referenced_call_ids,
    validate_schema_keywords,
    iter_violations,
)
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.totals import with_running_totals
from scoreloom.sources.scratch import materialize_to_scratch

ROLES = ("system", "user", "assistant", "tool")

_CALL_BLOCK_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_CALL_SCHEMA = (
    "call_id string, text string, needs array<string>, problems array<string>"
)
_RECORD_SCHEMA = "part long, chat string, n_messages int, n_calls int, valid boolean, problems array<string>"
_RECORD_BATCH_SIZE = 256


def format_tool_chats(
    turns: DataFrame,
    tools: Mapping[str, Mapping[str, Any]],
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_turns: int = 512,
) -> DataFrame:
    """Return ``chat``, ``n_messages``, ``n_calls``, ``valid`` and ``problems``, one row per conversation and ``part``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Conversations longer than ``part_turns`` turns
    are split into parts, so no conversation has to fit in a single task. A call moves forward to the latest part of
    its direct or transitive dependencies, and a result moves to the part of its call.

    Invalid data is kept in place and reported in ``problems``: malformed, unanswered or duplicate calls,
    unknown tools or roles, invalid arguments, unknown or circular dependencies, results without a call, and any
    result after a call's first. Null text is treated as empty, null turn numbers sort last, and ties are broken
    by a content hash. Duplicate rows are counted once, and null ids are grouped into one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    tools = parse_strict_json(canonical_json(tools))
    for schema in tools.values():
        validate_schema_keywords(schema)
    chat_log = turns.select(
        id_column, turn_column, F.lower(F.trim(role_column)), sanitize_text(text_column)
    )
    chat_log = _split_conversations(
        chat_log.toDF("conversation", "turn", "role", "text"), part_turns
    )

    is_assistant = F.col("role").eqNullSafe("assistant")
    is_result = F.col("role").eqNullSafe("tool")
    has_tool_calls = is_assistant & F.col("text").contains("<tool_call>")
    stripped_text = F.when(
        has_tool_calls,
        F.btrim(F.regexp_replace("text", _CALL_BLOCK_PATTERN, ""), F.lit(" \t\r\n")),
    )
    messages = chat_log.where(~is_result & ~stripped_text.eqNullSafe("")).withColumn(
        "text", F.coalesce(stripped_text, "text")
    )
    results = chat_log.where(is_result).withColumn(
        "call_id", F.get_json_object("text", "$.tool_call_id")
    )
    tool_events = _join_calls_to_results(
        materialize_to_scratch(_parse_calls(chat_log.where(has_tool_calls), tools)),
        results,
    )

    events = messages.withColumn("kind", F.lit("message")).unionByName(
        tool_events, allowMissingColumns=True
    )
    distinct_events = events.repartition("conversation", "part").distinct()
    sorted_events = distinct_events.sortWithinPartitions(
        "conversation", "part", "place", "position"
    ).drop("place", "position")
    schema = StructType().add(id_column, chat_log.schema["conversation"].dataType)
    schema = StructType([*schema, *StructType.fromDDL(_RECORD_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = groupby(
            (event for batch in batches for event in batch.to_pylist()),
            itemgetter("conversation", "part"),
        )
        for records in batched(
            ((*key, *_record(list(part_events))) for key, part_events in parts),
            _RECORD_BATCH_SIZE,
        ):
            yield pa.record_batch(list(map(list, zip(*records))), arrow_schema)

    return sorted_events.mapInArrow(serialize_partition, schema)


def topological_order(needs: Sequence[Sequence[int]]) -> tuple[list[int], bool]:
    """Sort steps topologically, breaking ties by input order. Return the order and whether a cycle was broken."""
    in_degree = [len(deps) for deps in needs]
    dependents = defaultdict(list)
    for step, deps in enumerate(needs):
        for dep in deps:
            dependents[dep].append(step)
    order = []
    ready = [step for step, degree in enumerate(in_degree) if not degree]
    while ready:
        order.append(heapq.heappop(ready))
        for step in dependents[order[-1]]:
            in_degree[step] -= 1
            if not in_degree[step]:
                heapq.heappush(ready, step)
    if len(order) == len(needs):
        return order, False
    # Break cycles: among the blocked steps, keep only dependencies on earlier steps.
    acyclic_deps = [
        [dep for dep in deps if dep < step or not in_degree[dep]]
        for step, deps in enumerate(needs)
    ]
    return topological_order(acyclic_deps)[0], True


def _split_conversations(chat_log: DataFrame, part_turns: int) -> DataFrame:
    """Replace ``turn`` with the tie-free sort key ``place`` and add ``part``. Only long conversations need a lookup."""
    digest = F.xxhash64("role", "text").alias("digest")
    chat_log = chat_log.withColumn(
        "place", F.struct(F.isnull("turn").alias("unnumbered"), "turn", digest)
    ).drop("turn")
    distinct_turns = chat_log.select(
        "conversation", "place", F.lit(1).alias("turns")
    ).distinct()
    join_key = F.struct("conversation", "place").alias("key")
    part = F.floor((F.col("turns_upto") - 1) / part_turns).alias("part")
    part_lookup = (
        with_running_totals(distinct_turns, ["conversation"], "place", ["turns"])
        .select(join_key, part)
        .where("part > 0")
    )
    return (
        lookup_join(
            chat_log.select("*", join_key), materialize_to_scratch(part_lookup), ["key"]
        )
        .drop("key")
        .fillna(0, "part")
    )


def _parse_calls(turns: DataFrame, tools: Mapping[str, Any]) -> DataFrame:
    blocks = F.posexplode(
        F.regexp_extract_all("text", F.lit(_CALL_BLOCK_PATTERN))
    ).alias("position", "block")
    parse_udf = make_text_udf(
        lambda texts: [_parse_call(text, tools) for text in texts.to_pylist()],
        _CALL_SCHEMA,
    )
    calls = turns.select("conversation", "part", "place", blocks).withColumn(
        "call", parse_udf("block")
    )
    return calls.select("conversation", "part", "place", "position", "call.*")


def _parse_call(
    block: str, tools: Mapping[str, Any]
) -> tuple[str | None, str, list[str], list[str]]:
    """Parse a call into its id, message, dependency ids and problems. Arguments may be a JSON-encoded string."""
    try:
        call = parse_strict_json(block)
        call_id, name, arguments = call["id"], call["name"], call.get("arguments", {})
        arguments = (
            parse_strict_json(arguments) if isinstance(arguments, str) else arguments
        )
        if type(call_id) not in (str, int) or not isinstance(name, str):
            raise TypeError("a call needs an id and a name")
    except (ValueError, KeyError, TypeError):
        return (
            None,
            canonical_json({"role": "assistant", "content": block}),
            [],
            ["malformed_call"],
        )
    problems = [
        f"invalid_arguments: {call_id}: {error}"
        for error in iter_violations(arguments, tools.get(name, True))
    ]
    if name not in tools:
        problems.append(f"unknown_tool: {call_id}")
    message = {
        "role": "assistant",
        "tool_calls": [{"id": str(call_id), "name": name, "arguments": arguments}],
    }
    return (
        str(call_id),
        canonical_json(message),
        get_referenced_call_ids(arguments),
        problems,
    )


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Join the first call and first result per id, and annotate every call, result and dependency with the outcome.

    Both sides are deduplicated to one row per id before the hash join, so a hot key cannot cause join fan-out.
    """
    join_key = F.struct("conversation", "call_id").alias("key")
    location = F.struct("part", "place", "position")
    first_calls = (
        calls.where("call_id IS NOT NULL")
        .groupBy(join_key)
        .agg(F.min(location).alias("call"))
    )
    first_results = results.groupBy(join_key).agg(F.min("place").alias("result"))
    links = materialize_to_scratch(
        first_calls.join(first_results.hint("shuffle_hash"), "key", "left")
    )

    deps = calls.select(
        "conversation", "part", "place", "position", F.explode("needs").alias("call_id")
    )
    resolved_deps = lookup_join(deps.select("*", join_key), links, ["key"]).where(
        "call IS NOT NULL"
    )
    moves = _find_call_moves(
        materialize_to_scratch(
            resolved_deps.select(
                _call_site(location).alias("site"),
                _call_site(F.col("call")).alias("needed"),
            )
        )
    )

    deps = deps.withColumn("kind", F.lit("need"))
    events = calls.withColumn("kind", F.lit("call")).unionByName(
        deps, allowMissingColumns=True
    )
    events = events.unionByName(
        results.withColumn("kind", F.lit("result")), allowMissingColumns=True
    )
    kind = F.col("kind")
    call = F.col("call")
    result = F.col("result")
    is_first_call = (kind == "call") & location.eqNullSafe(call)
    is_first_result = (kind == "result") & result.eqNullSafe(F.col("place"))
    problem = (
        F.when(is_first_call & result.isNull(), "unanswered_call")
        .when((kind == "call") & ~is_first_call & call.isNotNull(), "repeated_call_id")
        .when((kind == "result") & call.isNull(), "result_without_call")
        .when((kind == "result") & ~is_first_result, "repeated_result")
        .when((kind == "need") & call.isNull(), "unknown_dependency")
    )
    link_columns = {
        "link_problem": F.when(
            problem.isNotNull(), F.concat_ws(": ", problem, "call_id")
        ),
        "is_linked": is_first_call | is_first_result,
        "part": F.when(is_first_result, call["part"]).otherwise(F.col("part")),
    }
    linked = lookup_join(events.select("*", join_key), links, ["key"]).withColumns(
        link_columns
    )
    if moves is not None:
        linked = lookup_join(
            linked.withColumn(
                "site", _call_site(F.when(is_first_result, call).otherwise(location))
            ),
            moves,
            ["site"],
        )
        linked = linked.withColumn("part", F.coalesce("moved_to", "part")).drop(
            "site", "moved_to"
        )
    return linked.drop("key", "call", "result")


def _call_site(call: Column) -> Column:
    """Build a struct identifying a call's conversation and original location in the log."""
    return F.struct(
        "conversation",
        *(call[name].alias(name) for name in ("part", "place", "position")),
    )


def _find_call_moves(needs: DataFrame) -> DataFrame | None:
    """Return the calls that must move to a later part (``moved_to``), or None if there are none.

    ``needs`` holds materialized (``site``, ``needed``) dependency edges. Each iteration fully resolves the chains
    within an original part, so only cross-part dependencies require another iteration.
    """
    moves = None
    edges = needs.withColumns(
        {"moved_to": F.col("site.part"), "wanted": F.col("needed.part")}
    )
    schema = StructType([needs.schema["site"]]).add("moved_to", "long")
    group_keys = ["conversation", "part"]
    while not edges.where(
        F.col("wanted") > F.coalesce("moved_to", "site.part")
    ).isEmpty():
        parts = edges.select(
            "site.conversation", "site.part", "site", "needed", "wanted"
        )
        parts = parts.withColumn(
            "latest", F.max("wanted").over(Window.partitionBy(*group_keys))
        ).where("latest > part")
        target_parts = parts.groupBy(*group_keys).applyInArrow(
            _propagate_target_parts, schema
        )
        moves = materialize_to_scratch(
            target_parts.where("moved_to > site.part").distinct()
        )
        edges = lookup_join(
            lookup_join(needs, moves, ["site"]),
            moves.toDF("needed", "wanted"),
            ["needed"],
        )
        edges = materialize_to_scratch(
            edges.withColumn("wanted", F.coalesce("wanted", "needed.part"))
        )
    return moves


def _propagate_target_parts(needs: pa.Table) -> pa.Table:
    """Assign each call in a part the latest part it depends on, directly or through other calls in the same part."""
    sites, dep_sites = (
        list(map(repr, needs[name].to_pylist())) for name in ("site", "needed")
    )
    dependents, target_parts = defaultdict(list), {}
    for site, dep_site in zip(sites, dep_sites):
        dependents[dep_site].append(site)
    for part, start_site in sorted(
        zip(needs["wanted"].to_pylist(), sites), reverse=True
    ):
        stack = [start_site]
        while stack:
            if (site := stack.pop()) not in target_parts:
                target_parts[site] = part
                stack += dependents[site]
    return pa.table(
        {"site": needs["site"], "moved_to": [target_parts[site] for site in sites]}
    )


def _record(events: list[dict[str, Any]]) -> tuple[str, int, int, bool, list[str]]:
    """Build the output column values for one part from its events, given in log order."""
    problems = {
        problem
        for event in events
        for problem in (event["link_problem"], *(event["problems"] or ()))
        if problem
    }
    if any(
        event["kind"] == "message" and event["role"] not in ROLES for event in events
    ):
        problems.add("unknown_role")
    steps, results_by_call_id = [], {}
    for event in events:
        if event["kind"] == "result" and event["is_linked"]:
            results_by_call_id[event["call_id"]] = event
        elif event["kind"] != "need":
            steps.append(event)

    call_indices = {
        step["call_id"]: index for index, step in enumerate(steps) if step["is_linked"]
    }
    deps = [
        [
            call_indices[dep_id]
            for dep_id in step["needs"] or ()
            if dep_id in call_indices
        ]
        for step in steps
    ]
    order, has_cycle = topological_order(deps)
    if has_cycle:
        problems.add("circular_dependency")
    messages = []
    for step in (steps[index] for index in order):
        messages.append(_format_message(step))
        if step["is_linked"] and step["call_id"] in results_by_call_id:
            messages.append(_format_message(results_by_call_id[step["call_id"]]))
    n_calls = sum(step["kind"] == "call" for step in steps)
    return (
        f'{{"messages":[{",".join(messages)}]}}',
        len(messages),
        n_calls,
        not problems,
        sorted(problems),
    )


def _format_message(event: dict[str, Any]) -> str:
    if event["kind"] == "call":
        return event["text"]
    if event["kind"] == "message":
        return canonical_json({"role": event["role"], "content": event["text"]})
    try:
        content = parse_strict_json(event["text"])["content"]
    except (ValueError, KeyError, TypeError):
        content = event["text"]
    return canonical_json(
        {"role": "tool", "tool_call_id": event["call_id"], "content": content}
    )
