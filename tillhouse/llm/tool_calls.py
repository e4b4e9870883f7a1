"""Convert chat logs with tool calls into validated, canonically ordered transcripts.

A log has one row per message: `conv_id`, `turn`, `role`, `text`, `tool_calls` as a list of
(id, name, arguments as JSON text) and, for tool results, the `tool_call_id` of the matching call.
An argument `{"$result": "<id>"}` references the result of another call and creates a dependency on
it. Results are logged in arrival order, which may differ from call order.

Linking and ordering use narrow rows, one per message, and never collect a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.json_values import (
    canonical_json,
    parse_json,
    require_supported_schema,
    find_violations,
)
from tillhouse.llm.tasks import map_batches, iter_rows, working_tables
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.scratch import materialize

TOOL_CALLS_TYPE = "array<struct<id:string,name:string,arguments:string>>"
REFERENCE_KEY = "$result"

_PARSED_SCHEMA = (
    "conv_id bigint, turn bigint, digest binary, role string, answers string, json string, "
    "calls array<string>, needs array<string>, errors array<string>"
)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return (conv_id, position, role, json, n_calls, errors, valid) for each distinct message.

    `tools` maps each tool name to the JSON Schema of its arguments. Positions are zero-based and
    topologically ordered: messages are sorted by turn, calls within a message follow their
    dependencies, and results directly follow that message in call order. `json` is the message in
    canonical form.

    Invalid messages are kept. Each error is listed in `errors` as `<call id>: <error>`, and `valid`
    is true if the whole conversation has no errors. The error codes are `missing_id`,
    `duplicate_id`, `unknown_tool`, `malformed_arguments`, `invalid_arguments` (with the path and
    violated rule), `cyclic_dependency`, `unresolved_reference`, `missing_result`, `orphan_result`
    and `duplicate_result`. Only the first call and first result with a given id are linked; other
    results keep their logged position.

    Rows are deduplicated, ties within a turn are broken by content hash, null turns sort last, and
    a null `conv_id` is treated as its own conversation. Both tool columns are optional, and extra
    columns are ignored.
    """
    for schema in tools.values():
        require_supported_schema(schema)
    with working_tables(messages.sparkSession) as persist:
        parsed = materialize(_parse_messages(messages, dict(tools)))
        metadata = persist(
            parsed.drop("json").distinct().withColumn("place", _message_sort_key())
        )
        links = persist(_link_calls_to_results(metadata))
        with_sort_keys = persist(_order_messages(metadata, links))
        ordered = with_row_number(
            with_sort_keys, ["conv_id", "anchor", "step"], "position"
        )
        conversations = ordered.groupBy("conv_id").agg(
            F.min("position").alias("first"),
            F.every(F.size("errors") == 0).alias("valid"),
        )
        numbered = skew_join(ordered, conversations, "conv_id", null_safe=True)
    bodies = parsed.select("digest", "json").dropDuplicates(["digest"])
    position = (F.col("position") - F.col("first")).alias("position")
    return numbered.join(bodies, "digest").select(
        "conv_id", position, "role", "json", "n_calls", "errors", "valid"
    )


def build_transcripts(
    linked_messages: DataFrame, *, messages_per_part: int = 256
) -> DataFrame:
    """Aggregate linked messages into (conv_id, part, n_messages, n_calls, valid, errors, json).

    `json` is the canonical `{"messages":[...]}`. Conversations with more than `messages_per_part`
    messages are split into multiple parts to bound the row size.
    """
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    parts = linked_messages.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        F.every("valid").alias("valid"),
        F.sort_array(F.collect_list(F.struct("position", "json", "errors"))).alias(
            "messages"
        ),
    )
    transcript_json = F.concat(
        F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
    )
    transcripts = parts.withColumns(
        {"errors": F.flatten("messages.errors"), "json": transcript_json}
    )
    return transcripts.drop("messages")


def _parse_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Canonicalize each message, extract its call metadata and run per-message validation."""

    def to_valid_utf8(column: Column) -> Column:
        return F.make_valid_utf8(column.cast("string"))

    def normalize_call(call: Column) -> Column:
        return F.struct(
            *[
                to_valid_utf8(call[name]).alias(name)
                for name in ("id", "name", "arguments")
            ]
        )

    defaults = {
        "tool_calls": F.lit(None).cast(TOOL_CALLS_TYPE),
        "tool_call_id": F.lit(None),
    }
    df = messages.withColumns(
        {n: c for n, c in defaults.items() if n not in messages.columns}
    )
    df = df.select(
        *[F.col(name).cast("bigint") for name in ("conv_id", "turn")],
        *[
            to_valid_utf8(F.col(name)).alias(name)
            for name in ("role", "text", "tool_call_id")
        ],
        F.transform("tool_calls", normalize_call).alias("tool_calls"),
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turn, role, content, tool_call_id, raw_calls, digest in iter_rows(
            batches
        ):
            calls, external_refs, errors = (
                _validate_calls(raw_calls, tools) if raw_calls else ([], [], [])
            )
            if role == "tool" and tool_call_id is None:
                errors.append("?: missing_id")
            tool_fields = {"tool_call_id": tool_call_id, "tool_calls": calls or None}
            message = {"role": role, "content": content}
            json = canonical_json(
                message | {k: v for k, v in tool_fields.items() if v is not None}
            )
            call_ids = [call["id"] for call in calls]
            yield conv_id, turn, digest, role, tool_call_id, json, call_ids, external_refs, errors

    digest = F.unhex(F.substring(F.sha2(F.to_json(F.struct("*")), 256), 1, 32))
    return map_batches(df.withColumn("digest", digest), parse_batches, _PARSED_SCHEMA)


def _validate_calls(
    raw_calls: Sequence[dict], tools: Mapping[str, Mapping]
) -> tuple[list, list, list]:
    """Return a message's calls in dependency order, its references to other messages, and errors."""
    calls, errors = [], []
    for call in raw_calls:
        call_errors = ["missing_id"] if call["id"] is None else []
        if call["name"] not in tools:
            call_errors.append("unknown_tool")
        try:
            call = call | {"arguments": parse_json(call["arguments"] or "{}")}
        except ValueError:
            call_errors.append("malformed_arguments")
        else:
            violations = find_violations(
                call["arguments"], tools.get(call["name"], True)
            )
            call_errors += [
                f"invalid_arguments {violation}" for violation in violations
            ]
        calls.append(call)
        errors += [(call["id"], error) for error in call_errors]

    index_by_id = {call["id"]: i for i, call in reversed(list(enumerate(calls)))}
    references = [set(_find_references(call["arguments"])) for call in calls]
    order = topological_order(
        [{index_by_id[ref] for ref in refs & index_by_id.keys()} for refs in references]
    )
    blocked_by_cycle = sorted(set(range(len(calls))) - set(order))
    errors += [(calls[i]["id"], "cyclic_dependency") for i in blocked_by_cycle]
    return (
        [calls[i] for i in order + blocked_by_cycle],
        sorted(set().union(*references) - index_by_id.keys()),
        [
            f"{'?' if call_id is None else call_id}: {error}"
            for call_id, error in errors
        ],
    )


def _find_references(value: object) -> Iterator[str]:
    if isinstance(value, dict) and isinstance(value.get(REFERENCE_KEY), str):
        yield value[REFERENCE_KEY]
    elif isinstance(value, (dict, list)):
        for item in value.values() if isinstance(value, dict) else value:
            yield from _find_references(item)


def topological_order(dependencies: Sequence[set[int]]) -> list[int]:
    """Sort nodes with Kahn's algorithm, taking the smallest ready node first.

    Nodes in or downstream of a cycle are omitted.
    """
    in_degree = [len(node_deps) for node_deps in dependencies]
    dependents: list[list[int]] = [[] for _ in dependencies]
    for node, node_deps in enumerate(dependencies):
        for dependency in node_deps:
            dependents[dependency].append(node)
    order = []
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    while ready:
        order.append(heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heappush(ready, dependent)
    return order


def _message_sort_key() -> Column:
    return F.struct(F.isnull("turn").alias("unnumbered"), "turn", "digest")


def _call_key(id_column: str) -> Column:
    """Build the (conv_id, call id) join key. Using a struct makes the join null-safe."""
    return F.struct("conv_id", F.col(id_column).alias("id")).alias("key")


def _explode_calls(metadata: DataFrame) -> DataFrame:
    calls = metadata.select(
        "conv_id", "place", F.posexplode("calls").alias("step", "id")
    )
    return calls.dropna(subset="id").select(
        _call_key("id"), F.struct("place", "step").alias("use")
    )


def _link_calls_to_results(metadata: DataFrame) -> DataFrame:
    """Return the sort keys of the first `call` and first `result` for each call id."""
    calls = _explode_calls(metadata).groupBy("key").agg(F.min("use").alias("call"))
    result_messages = metadata.dropna(subset="answers").select(
        _call_key("answers"), "place"
    )
    results = result_messages.groupBy("key").agg(F.min("place").alias("result"))
    return calls.join(results.hint("shuffle_hash"), "key", "left")


def _format_error(id_column: str, error: Column) -> Column:
    return F.concat(id_column, F.lit(": "), error)


def _find_call_errors(metadata: DataFrame, links: DataFrame) -> DataFrame:
    """Return (digest, faults) for messages whose calls or references cannot be linked."""
    refs = metadata.select("conv_id", "place", F.explode("needs").alias("id"))
    ref_use = F.struct("place", F.lit(None).cast("int").alias("step")).alias("use")
    uses = skew_join(
        _explode_calls(metadata).unionByName(refs.select(_call_key("id"), ref_use)),
        links,
        "key",
    )
    use, call = F.col("use"), F.col("call")
    unresolved = F.when(
        call.isNull() | (call.place > use.place), "unresolved_reference"
    )
    error = (
        F.when(use.step.isNull(), unresolved)
        .when(use != call, "duplicate_id")
        .when(F.isnull("result"), "missing_result")
    )
    errors = uses.select(
        "use.place.digest", _format_error("key.id", error).alias("fault")
    ).dropna()
    return errors.groupBy("digest").agg(F.collect_list("fault").alias("faults"))


def _order_messages(metadata: DataFrame, links: DataFrame) -> DataFrame:
    """Return each message with all its errors and its sort keys, `anchor` and `step`.

    A linked result is anchored to the calling message, with the call's index as its step.
    """
    results = metadata.dropna(subset="answers").select("*", _call_key("answers"))
    messages = skew_join(results, links, "key").unionByName(
        metadata.filter(F.isnull("answers")), allowMissingColumns=True
    )
    is_linked = F.col("result") == F.col("place")
    error = F.when(F.isnull("call"), "orphan_result").when(
        ~is_linked, "duplicate_result"
    )
    errors = F.concat(
        "errors",
        F.coalesce("faults", F.array()),
        F.array(_format_error("answers", error)),
    )
    return messages.join(_find_call_errors(metadata, links), "digest", "left").select(
        "conv_id",
        "digest",
        "role",
        F.when(is_linked, F.col("call.place"))
        .otherwise(F.col("place"))
        .alias("anchor"),
        F.when(is_linked, F.col("call.step")).otherwise(-1).alias("step"),
        F.size("calls").alias("n_calls"),
        F.sort_array(F.array_compact(errors)).alias("errors"),
    )
