"""Link, order, validate and serialise chat logs with tool calls, using only DataFrame functions.

A log has the columns `conv_id`, `turn`, `role` and `text`. For two roles, `text` holds a JSON object:

    tool_call    {"id": "c2", "name": "fetch", "arguments": {"page": 3}, "depends_on": ["c1"]}
    tool_result  {"id": "c2", "content": ...}

`arguments` may also be a JSON-encoded string, and `depends_on` is optional. Linking and ordering operate on small
keys, and texts are shuffled once. No step collects a conversation into one task, so conversations can be any length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.costly import evaluate_once, bind_once
from rainledger.llm.dependencies import topological_moves
from rainledger.llm.json_values import (
    has_type,
    member,
    parse_json_value,
    schema_violations,
)
from rainledger.operators.ranking import add_group_row_number
from rainledger.operators.rows import join_skewed_lookup, alias_columns
from rainledger.sources.storage import staged

CALL, RESULT = "tool_call", "tool_result"

_CALL_KEY = ["conversation", "call_id"]
_CALL_POSITION_KEY = ["conversation", "called"]
_MESSAGE_KEY = ["conversation", "logged"]


def link_tool_calls(log: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return `conv_id`, `position`, `turn`, `role`, `call_id`, `problems` and canonical `json` for each message.

    `position` is zero-based within each conversation. Messages are ordered by turn, except that a call is moved
    after its dependencies and a result immediately follows its call. `tool_schemas` maps each tool name to the
    JSON Schema of its arguments. Invalid messages are kept, with their validation errors listed in `problems`:

    - `malformed`: the text is not a JSON object with an id. It is serialised as a plain message.
    - `duplicate_id`: a call or result reuses the id of an earlier one. It is not reordered.
    - `unanswered`, `orphan_result`: a call without a result, or a result without a call.
    - `unknown_dependency`, `cyclic_dependency`: the call depends on an unknown call, or closes a cycle.
    - `unknown_tool`, or `arguments<path>: <keyword>` for each schema violation.

    Rows are deduplicated. Null turns sort last, ties are broken by a hash of role and text, and rows with a null
    `conv_id` form one conversation. A null role or text is serialised as null, and texts are never truncated.
    Other columns are ignored, and an empty log returns no rows.
    """
    messages = _with_message_keys(log)
    metadata = staged(
        _parse_tool_messages(messages).select(
            *_MESSAGE_KEY, "role", "call_id", "depends_on"
        )
    )
    links = staged(_build_call_links(metadata))
    resolved_links = join_skewed_lookup(
        links, _resolve_dependencies(links), _CALL_POSITION_KEY, "left"
    )
    ordered = add_group_row_number(
        _assign_sort_keys(metadata, resolved_links), "conversation", ["slot"]
    )
    texts = messages.groupBy(*_MESSAGE_KEY).agg(
        F.min(F.struct("turn", "role", "text")).alias("message")
    )
    parsed = _parse_tool_messages(
        texts.select(*_MESSAGE_KEY, "message.*").join(ordered, _MESSAGE_KEY)
    )
    return parsed.withColumn(
        "arguments",
        evaluate_once(F.when(_is_tool_message(CALL), _parse_arguments(F.col("body")))),
    ).select(
        "conversation.conv_id",
        "position",
        "turn",
        "role",
        "call_id",
        F.concat(
            F.coalesce("problems", _unlinked_problems()),
            _argument_problems(tool_schemas),
        ).alias("problems"),
        _canonical_json().alias("json"),
    )


def build_transcripts(linked_messages: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate `link_tool_calls` output into canonical `json` and an `is_valid` flag per conversation `part`."""
    messages = F.array_sort(F.collect_list(F.struct("position", "json")))["json"]
    return linked_messages.groupBy(
        "conv_id", F.floor(F.col("position") / max_messages).alias("part")
    ).agg(
        F.concat(
            F.lit('{"messages":['), F.array_join(messages, ","), F.lit("]}")
        ).alias("json"),
        F.bool_and(F.size("problems") == 0).alias("is_valid"),
    )


def _with_message_keys(log: DataFrame) -> DataFrame:
    """Add two non-null keys to the log: `conversation`, and `logged` for the message's original position in it."""
    turn = F.col("turn").cast("long")
    role = F.col("role").cast("string")
    text = F.col("text").cast("string")
    position_fields = {
        "turn": F.coalesce(turn, F.lit((1 << 63) - 1)),
        "digest": F.xxhash64(role.isNull(), role, text),
    }
    key_columns = {
        "conversation": F.struct("conv_id"),
        "logged": F.struct(*alias_columns(position_fields)),
    }
    return log.select(
        *alias_columns(key_columns | {"turn": turn, "role": role, "text": text})
    )


def _parse_tool_messages(messages: DataFrame) -> DataFrame:
    """Add `body`, `call_id` and `depends_on` for tool messages. `call_id` is null unless the message is well-formed."""
    body = F.when(F.col("role").isin(CALL, RESULT), parse_json_value(F.col("text")))
    call_id = member(F.col("body"), "$.id")
    single_dependency = F.array(member(F.col("body"), "$.depends_on", "string"))
    dependencies = F.coalesce(
        member(F.col("body"), "$.depends_on", "array<string>"), single_dependency
    )
    return messages.withColumn("body", evaluate_once(body)).withColumns(
        {
            "call_id": F.when(
                has_type(call_id, "string", "number"), call_id.cast("string")
            ),
            "depends_on": F.sort_array(F.array_distinct(F.array_compact(dependencies))),
        }
    )


def _is_tool_message(role: str) -> Column:
    return F.isnotnull("call_id") & (F.col("role") == role)


def _build_call_links(metadata: DataFrame) -> DataFrame:
    """Join each id's first call (position `called`, and `depends_on`) to its first result (position `answered`)."""
    first_call = F.min(F.struct(F.col("logged").alias("called"), "depends_on")).alias(
        "first"
    )
    calls = (
        metadata.filter(_is_tool_message(CALL))
        .groupBy(*_CALL_KEY)
        .agg(first_call)
        .select(*_CALL_KEY, "first.*")
    )
    results = (
        metadata.filter(_is_tool_message(RESULT))
        .groupBy(*_CALL_KEY)
        .agg(F.min("logged").alias("answered"))
    )
    return calls.join(results.hint("shuffle_hash"), _CALL_KEY, "full")


def _resolve_dependencies(links: DataFrame) -> DataFrame:
    """Return `move`, `has_unknown` and `is_cyclic` for calls that need reordering or have invalid dependencies."""
    edges = links.select(*_CALL_POSITION_KEY, F.explode("depends_on").alias("call_id"))
    call_positions = links.select(*_CALL_KEY, F.col("called").alias("needed"))
    edges = staged(edges.join(call_positions, _CALL_KEY, "left").drop("call_id"))
    unresolved = edges.filter(F.isnull("needed")).select(
        *_CALL_POSITION_KEY, F.lit(True).alias("has_unknown")
    )
    statuses = topological_moves(edges.filter(F.isnotnull("needed"))).unionByName(
        unresolved, allowMissingColumns=True
    )
    return statuses.groupBy(*_CALL_POSITION_KEY).agg(
        *[F.max(name).alias(name) for name in ("move", "has_unknown", "is_cyclic")]
    )


def _assign_sort_keys(metadata: DataFrame, resolved_links: DataFrame) -> DataFrame:
    """Return each message's final sort key (`slot`) and its link's `problems`, which is null for unlinked messages.

    Links store the log positions of both messages, so matching them back does not require shuffling call ids.
    """

    def build_endpoint(position_col: str, is_result: bool, **checks: Column) -> Column:
        sort_key = _message_sort_key(
            F.coalesce("called", "answered"),
            is_result,
            F.col("move.anchor"),
            F.col("move.depth"),
        )
        return F.struct(
            *alias_columns(
                {
                    "logged": F.col(position_col),
                    "slot": sort_key,
                    "problems": _true_condition_names(**checks),
                }
            )
        )

    dependency_checks = {
        "unknown_dependency": F.col("has_unknown"),
        "cyclic_dependency": F.col("is_cyclic"),
    }
    call = build_endpoint(
        "called", False, unanswered=F.isnull("answered"), **dependency_checks
    )
    result = build_endpoint("answered", True, orphan_result=F.isnull("called"))
    linked = resolved_links.select(
        "conversation", F.inline(F.array(call, result))
    ).filter(F.isnotnull("logged"))
    messages = (
        metadata.select(*_MESSAGE_KEY)
        .unionByName(linked, allowMissingColumns=True)
        .groupBy(*_MESSAGE_KEY)
    )
    default_sort_key = _message_sort_key(
        F.col("logged"), False, F.lit(None), F.lit(None)
    )
    return messages.agg(
        F.coalesce(F.max("slot"), default_sort_key).alias("slot"),
        F.max("problems").alias("problems"),
    )


def _message_sort_key(
    log_position: Column, is_result: bool, anchor: Column, depth: Column
) -> Column:
    """Build a message's sort key. `anchor` and `depth` are null unless its call was reordered."""
    move_fields = {
        "anchor": F.coalesce(anchor, log_position),
        "depth": F.coalesce(depth, F.lit(0)),
    }
    return F.struct(
        *alias_columns(
            move_fields | {"own_place": log_position, "is_result": F.lit(is_result)}
        )
    )


def _unlinked_problems() -> Column:
    is_malformed = F.col("role").isin(CALL, RESULT) & F.isnull("call_id")
    return _true_condition_names(
        malformed=is_malformed, duplicate_id=F.isnotnull("call_id")
    )


def _true_condition_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def _parse_arguments(body: Column) -> Column:
    """Extract a call's arguments, decoding JSON-encoded strings and defaulting to an empty object."""

    def decode_arguments(raw_arguments: Column) -> Column:
        decoded = F.when(
            has_type(raw_arguments, "string"),
            parse_json_value(raw_arguments.cast("string")),
        )
        return F.coalesce(decoded, raw_arguments, F.parse_json(F.lit("{}")))

    return bind_once(member(body, "$.arguments"), decode_arguments)


def _argument_problems(tool_schemas: Mapping[str, Mapping]) -> Column:
    name = member(F.col("body"), "$.name", "string")
    problems = F.when(~_is_tool_message(CALL), F.array())
    for tool, schema in tool_schemas.items():
        problems = problems.when(
            name == tool, schema_violations(F.col("arguments"), schema, "arguments")
        )
    return problems.otherwise(F.array(F.lit("unknown_tool")))


def _canonical_json() -> Column:
    def serialise(**fields: Column) -> Column:
        sorted_fields = dict(sorted({**fields, "role": F.col("role")}.items()))
        return F.to_json(
            F.struct(*alias_columns(sorted_fields)), {"ignoreNullFields": "false"}
        )

    body, call_id = F.col("body"), F.col("call_id")
    name = member(body, "$.name", "string")
    arguments = F.col("arguments")
    depends_on = F.col("depends_on")
    return (
        F.when(
            _is_tool_message(CALL),
            serialise(
                id=call_id, name=name, arguments=arguments, depends_on=depends_on
            ),
        )
        .when(
            _is_tool_message(RESULT),
            serialise(id=call_id, content=member(body, "$.content")),
        )
        .otherwise(serialise(content=F.col("text")))
    )
