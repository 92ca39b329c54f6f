"""All chat turns, tools and results in this module are synthetic test data."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from rainledger.llm import dependencies
from rainledger.llm.json_values import parse_json_value, schema_violations
from rainledger.llm.tool_calls import link_tool_calls, build_transcripts
from tests.llm.corpus import get_physical_plan, rows, with_conflicting_columns
from tests.support import disable_coalescing_and_broadcast

FORECAST_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {
            "type": "string",
            "minLength": 2,
            "pattern": "^[A-Z]",
            "description": "Where.",
        },
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["mm", 1.5, None]},
        "spots": {
            "type": ["array", "null"],
            "maxItems": 2,
            "items": {"required": ["a.b"], "properties": {"a.b": {"type": "boolean"}}},
        },
    },
}
TOOL_SCHEMAS = {"forecast": FORECAST_SCHEMA, "ping": {}}


def make_tool_call(call_id, *depends_on, name="ping", **extra_fields):
    return "tool_call", json.dumps(
        {"name": name, "id": call_id, "depends_on": depends_on, **extra_fields}
    )


def result(call_id, content="ok"):
    return "tool_result", json.dumps({"id": call_id, "content": content})


def make_conversation_df(spark, records):
    return rows(spark, "conv_id LONG, turn LONG, role STRING, text STRING", records)


def make_turns(conv_id, *messages):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module")
def linked(spark):
    """Link tool calls for several small conversations in one batch and cache the result."""
    arguments = '{ "days": 2, "city": "\\u00c9vry" }'
    records = [
        *make_turns(
            1,
            ("user", "Hi"),
            result("b"),
            make_tool_call("c", "b"),
            make_tool_call("b", "a"),
            ("user", "Hm"),
            make_tool_call("a"),
        ),
        *[(1, 6, "user", "?"), (1, 7, *result("c")), (1, 8, *result("a"))],
        *make_turns(
            2,
            make_tool_call("a"),
            make_tool_call("a"),
            result("a"),
            result("a"),
            make_tool_call("b", "x"),
            result("x"),
            ("tool_call", "{"),
        ),
        *make_turns(
            3,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "c"),
            make_tool_call("d", "a"),
        ),
        *make_turns(
            4,
            make_tool_call(7, name="forecast", arguments=arguments),
            result("7", {"z": [1, None], "a": "é\n"}),
        ),
        *[
            (4, 2, *make_tool_call("u", name="unheard")),
            (4, 3, *make_tool_call("v", name="forecast")),
            (4, 4, *make_tool_call(None)),
        ],
        *[
            (None, None, "user", "last"),
            (None, 1, None, None),
            (None, 1, None, None),
            (None, 2, "tool_result", None),
        ],
        *[
            (5, 0, "user", "x" * 2_000_000),
            (5, 0, "user", ""),
            (5, 1, *result("big", "y" * 2_000_000)),
        ],
    ]
    linked_df = link_tool_calls(
        with_conflicting_columns(
            make_conversation_df(spark, records), "position json body call_id logged"
        ),
        TOOL_SCHEMAS,
    )
    assert not re.search(
        "Python|Pandas|Arrow|Window|Cartesian|NestedLoop", get_physical_plan(linked_df)
    )
    return linked_df.cache()


def conversation(linked_df, conv_id):
    messages = sorted(
        linked_df.where(F.col("conv_id").eqNullSafe(conv_id)).collect(),
        key=lambda row: row.position,
    )
    assert [row.position for row in messages] == list(range(len(messages)))
    return messages


def test_orders_calls_after_dependencies_and_results_after_calls(linked):
    assert [(row.turn, row.problems) for row in conversation(linked, 1)] == [
        (turn, []) for turn in (0, 4, 5, 8, 3, 1, 2, 7, 6)
    ]


def test_reports_broken_links_without_dropping_messages(linked):
    assert [(row.turn, row.problems) for row in conversation(linked, 2)] == [
        (0, []),
        (2, []),
        (1, ["duplicate_id"]),
        (3, ["duplicate_id"]),
        (4, ["unanswered", "unknown_dependency"]),
        (5, ["orphan_result"]),
        (6, ["malformed"]),
    ]


def test_breaks_and_reports_dependency_cycles(linked):
    actual = [
        (row.call_id, "cyclic_dependency" in row.problems)
        for row in conversation(linked, 3)
    ]
    assert actual == [("b", True), ("a", False), ("c", True), ("d", False)]


def test_arguments_are_validated_and_messages_are_canonical(linked):
    messages = conversation(linked, 4)
    assert [row.problems for row in messages] == [
        ["arguments.city: pattern"],
        [],
        ["unanswered", "unknown_tool"],
        ["unanswered", "arguments.city: required"],
        ["malformed"],
    ]
    arguments = {"city": "Évry", "days": 2}
    assert [row.json for row in messages[:2]] == [
        to_canonical_json(
            {
                "role": "tool_call",
                "id": "7",
                "name": "forecast",
                "arguments": arguments,
                "depends_on": [],
            }
        ),
        to_canonical_json(
            {"role": "tool_result", "id": "7", "content": {"z": [1, None], "a": "é\n"}}
        ),
    ]


def test_handles_edge_case_rows(spark, linked):
    assert [(row.json, row.problems) for row in conversation(linked, None)] == [
        ('{"content":null,"role":null}', []),
        ('{"content":null,"role":"tool_result"}', ["malformed"]),
        ('{"content":"last","role":"user"}', []),
    ]
    assert sorted(
        len(json.loads(row.json)["content"]) for row in conversation(linked, 5)
    ) == [0, 2_000_000, 2_000_000]
    assert link_tool_calls(make_conversation_df(spark, []), {}).isEmpty()


def test_transcripts_are_canonical_and_split_by_max_messages(linked):
    parts = sorted(
        build_transcripts(linked.where("conv_id IN (1, 2)"), max_messages=5).collect()
    )
    assert [(row.conv_id, row.part, row.is_valid) for row in parts] == [
        (conv_id, part, conv_id == 1) for conv_id in (1, 2) for part in (0, 1)
    ]
    assert parts[1].json == to_canonical_json(
        {"messages": [json.loads(row.json) for row in conversation(linked, 1)[5:]]}
    )


def test_shuffled_calls_are_topologically_sorted(spark):
    rng, deps_by_call, records = random.Random(1), {}, []
    for conv_id, width in enumerate([150, *[2] * 20]):
        layers = [[f"{layer}-{i}" for i in range(width)] for layer in range(4)]
        for depth, layer in enumerate(layers):
            upstream_ids = [
                call_id
                for upstream_layer in layers[:depth]
                for call_id in upstream_layer
            ]
            deps_by_call |= {
                (conv_id, call_id): rng.sample(upstream_ids, min(2, depth))
                for call_id in layer
            }
        messages = [
            message
            for layer in layers
            for call_id in layer
            for message in (
                make_tool_call(call_id, *deps_by_call[conv_id, call_id]),
                result(call_id),
            )
        ]
        records += make_turns(conv_id, *rng.sample(messages, len(messages)))
    with disable_coalescing_and_broadcast(spark):
        linked_rows = link_tool_calls(
            make_conversation_df(spark, records), TOOL_SCHEMAS
        ).collect()
    positions = {
        (row.conv_id, row.call_id, row.role): row.position for row in linked_rows
    }
    assert len(positions) == len(records) and not any(
        row.problems for row in linked_rows
    )
    for (conv_id, call_id), deps in deps_by_call.items():
        assert (
            positions[conv_id, call_id, "tool_result"]
            == positions[conv_id, call_id, "tool_call"] + 1
        )
        assert all(
            positions[conv_id, dep, "tool_result"]
            < positions[conv_id, call_id, "tool_call"]
            for dep in deps
        )


def compute_call_ordering(spark, edges):
    """Map each (conversation, call) to its (anchor, depth) sort key and its is_cyclic flag."""
    moves_df = dependencies.topological_moves(
        rows(spark, "conversation LONG, called LONG, needed LONG", edges)
    )
    default_ordering = {
        (conv_id, call): ((call, 0), False)
        for conv_id, *endpoints in edges
        for call in endpoints
    }
    return default_ordering | {
        row[:2]: (tuple(row.move or (row.called, 0)), row.is_cyclic)
        for row in moves_df.collect()
    }


def test_long_dependency_chains_converge_in_few_iterations(spark, monkeypatch):
    last = 1000
    staged_dfs = []
    original_staged = dependencies.staged
    monkeypatch.setattr(
        dependencies, "staged", lambda df: staged_dfs.append(df) or original_staged(df)
    )
    reversed_chain = [(1, i, i + 1) for i in range(last)]
    late_dependency_chain = [(2, 0, last), *[(2, i, i - 1) for i in range(1, last)]]
    cycle = [(3, i, (i + 1) % (last + 1)) for i in range(last + 1)]

    ordering = compute_call_ordering(
        spark, reversed_chain + late_dependency_chain + cycle
    )

    for i in range(last + 1):
        assert ordering[1, i] == ((last, last - i), False)
        assert ordering[2, i] == ((last, (i + 1) % (last + 1)), False)
        assert ordering[3, i] == ((last, last - i), i == last)
    assert len(staged_dfs) < 20


def test_only_cyclic_calls_may_precede_their_dependencies(spark):
    rng = random.Random(2)
    edges = [
        (conv_id, rng.randrange(8), rng.randrange(8))
        for conv_id in range(40)
        for _ in range(9)
    ]

    def find_reachable(conv_id, start):
        reachable = set()
        for _ in range(8):
            reachable |= {
                dep
                for edge_conv_id, call, dep in edges
                if edge_conv_id == conv_id and call in reachable | {start}
            }
        return reachable

    ordering = compute_call_ordering(spark, edges)
    for conv_id, call, dep in edges:
        sort_key, is_cyclic = ordering[conv_id, call]
        assert (
            call in find_reachable(conv_id, call)
            if is_cyclic
            else sort_key > ordering[conv_id, dep][0]
        )


def test_reports_every_schema_violation(spark):
    cases = {
        '{"city": "Pune", "days": 7.0, "unit": 1.50, "spots": [{"a.b": true}]}': [],
        '{"city": "Pune", "unit": null, "spots": null}': [],
        '["Pune"]': ["$: type"],
        '{"town": 1}': ["$.city: required", "$: additionalProperties"],
        '{"city": null, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "p", "days": 0.5}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.days: type",
            "$.days: minimum",
        ],
        '{"city": "Pune", "days": 8, "unit": "1.5"}': [
            "$.days: maximum",
            "$.unit: enum",
        ],
        '{"city": "Pune", "spots": [{}, {}, {"a.b": 1}]}': [
            "$.spots: maxItems",
            "$.spots[].a.b: required",
            "$.spots[].a.b: type",
        ],
    }
    parsed_df = rows(spark, "text STRING", zip(cases)).select(
        "text", F.try_parse_json("text").alias("value")
    )
    assert (
        dict(
            parsed_df.select(
                "text", schema_violations(F.col("value"), FORECAST_SCHEMA, "$")
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(F.col("value"), {"items": {"oneOf": []}}, "$")


def test_parser_requires_exactly_one_valid_json_value(spark):
    # All inputs except the first are deliberately invalid.
    texts = [
        ' {"b": 1.50, "a": "\\u0041"} ',
        "",
        "{} x",
        "{},{}",
        '{},"x"] y',
        '{"a": 1, "a": 2}',
        "{'a': 1}",
        None,
    ]
    parsed_df = rows(spark, "text STRING", zip(texts)).select(
        F.to_json(parse_json_value(F.col("text")))
    )
    assert [row[0] for row in parsed_df.collect()] == ['{"a":"A","b":1.5}', *[None] * 7]
