"""Tests for tool call validation and transcript formatting. All chat messages in this file are synthetic."""

import json
import random
import re

import pytest

from tests.llm.made_up import create_df, with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.json_schema import parse_schema, validation_errors
from tidemark.llm.tool_calls import format_transcripts

MESSAGES_SCHEMA = """conv_id bigint, turn bigint, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"""
ORDER = {
    "type": "object",
    "required": ["lines"],
    "additionalProperties": False,
    "properties": {
        "note": {"type": ["string", "null"], "maxLength": 3},
        "lines": {
            "type": "array",
            "minItems": 1,
            "items": {
                "required": ["count"],
                "properties": {
                    "count": {"type": "integer", "minimum": 1},
                    "size": {"enum": ["S", 2]},
                },
            },
        },
    },
}
VALIDATION_CASES = {
    '{"lines": [{"count": 2.0, "size": 2, "free": {}}], "note": null}': [],
    "[]": ["$: wrong type"],
    '{"other": 1, "note": "long"}': [
        "$.lines: missing",
        "$.note: wrong length",
        "$.other: not allowed",
    ],
    '{"lines": [], "note": 5}': ["$.lines: wrong length", "$.note: wrong type"],
    '{"lines": [{"count": "1"}, {"count": 0, "size": "2"}, {}, {"count": 1.5}]}': [
        "$.lines[0].count: wrong type",
        "$.lines[1].count: out of range",
        "$.lines[1].size: not among the choices",
        "$.lines[2].count: missing",
        "$.lines[3].count: wrong type",
    ],
}

FILTER = {
    "$ref": "#/$defs/condition",
    "$defs": {
        "condition": {
            "anyOf": [
                {"type": "null"},
                {"type": "number", "exclusiveMinimum": 0},
                {
                    "allOf": [
                        {"$ref": "#/$defs/group"},
                        {"properties": {"op": {"const": "and"}}},
                    ]
                },
                {
                    "allOf": [
                        {"$ref": "#/$defs/group"},
                        {"properties": {"op": {"const": "or"}}},
                    ]
                },
            ]
        },
        "group": {
            "type": "object",
            "required": ["op"],
            "properties": {"of": {"items": {"$ref": "#"}}},
        },
    },
}
TAGS_SCHEMA = {
    "maxProperties": 2,
    "properties": {
        "tags": {
            "uniqueItems": True,
            "items": {
                "oneOf": [{"type": "string"}, {"type": "number", "exclusiveMaximum": 3}]
            },
        },
        "loop": {"$ref": "#/properties/loop"},
        "remote": {"$ref": "other.json#/nothing"},
    },
}


def make_nested_filter(innermost, depth):
    return '{"op": "or", "of": [null, ' * depth + innermost + "]}" * depth


FILTER_VALIDATION_CASES = {
    **dict.fromkeys(
        ["null", "2", '{"op": "and", "of": []}', make_nested_filter("1", 30)], []
    ),
    **dict.fromkeys(
        [
            "0",
            '"x"',
            '{"op": "not"}',
            "{}",
            make_nested_filter("0", 1),
            make_nested_filter("0", 30),
        ],
        ["$: fits no alternative"],
    ),
}
TAG_VALIDATION_CASES = {
    '{"tags": ["a", 2], "loop": 1}': [],
    '{"tags": ["a", 3, "a"]}': [
        "$.tags: repeated item",
        "$.tags[1]: fits no alternative",
    ],
    '{"tags": [], "loop": 1, "remote": 1}': [
        "$.remote: unsupported_schema",
        "$: wrong length",
    ],
}
UNSUPPORTED_SCHEMAS = [
    "{",
    "3",
    '{"$ref": "#/gone"}',
    '{"pattern": "("}',
    '{"not": {"contains": {}}}',
]


def reference_is_valid(value, schema):
    if isinstance(schema, bool):
        return schema
    json_type = {
        dict: "object",
        list: "array",
        str: "string",
        int: "integer",
        float: "number",
    }[type(value)]
    fields = value if json_type == "object" else {}
    items = value if json_type == "array" else []
    patterns = schema.get("patternProperties", {})
    prefix_items = schema.get("prefixItems", [])

    def get_subschemas(key):
        matched = [
            subschema
            for name, subschema in schema.get("properties", {}).items()
            if name == key
        ]
        matched += [
            subschema
            for pattern, subschema in patterns.items()
            if re.search(pattern, key)
        ]
        return matched or [schema.get("additionalProperties", True)]

    return all(
        [
            schema.get("type", json_type)
            in (json_type, json_type.replace("integer", "number")),
            json_type not in ("integer", "number")
            or round(value * 10) % round(schema.get("multipleOf", 0.1) * 10) == 0,
            json_type != "string" or re.search(schema.get("pattern", ""), value),
            *(
                reference_is_valid(field, subschema)
                for key, field in fields.items()
                for subschema in get_subschemas(key)
            ),
            *(
                reference_is_valid(key, schema.get("propertyNames", True))
                for key in fields
            ),
            *map(
                reference_is_valid,
                items,
                prefix_items + [schema.get("items", True)] * len(items),
            ),
            *(
                reference_is_valid(value, subschema)
                for subschema in schema.get("allOf", [])
            ),
            any(
                reference_is_valid(value, subschema)
                for subschema in schema.get("anyOf", [True])
            ),
            sum(
                reference_is_valid(value, subschema)
                for subschema in schema.get("oneOf", [True])
            )
            == 1,
            not reference_is_valid(value, schema.get("not", False)),
        ]
    )


def random_schema(rng, depth):
    leaf_schemas = [
        {"type": json_type}
        for json_type in ("object", "array", "string", "integer", "number")
    ]
    leaf_schemas += [
        {"multipleOf": 0.3},
        {"multipleOf": 2},
        {"pattern": "^a"},
        {"pattern": "b"},
        True,
        False,
    ]
    if not depth or rng.random() < 0.2:
        return rng.choice(leaf_schemas)
    left = random_schema(rng, depth - 1)
    right = random_schema(rng, depth - 1)
    keywords = dict.fromkeys(["allOf", "anyOf", "oneOf", "prefixItems"], [left, right])
    keywords |= {
        "not": left,
        "items": right,
        "additionalProperties": right,
        "propertyNames": left,
    }
    keywords |= {
        "properties": {"a": left},
        "patternProperties": {"^a": right, "b": left},
    }
    return dict(rng.sample(sorted(keywords.items()), 2))


def make_call_with_result(arguments):
    return [(0, "assistant", None, [("a", "echo", arguments)], None), result(1, "a")]


def make_call_message(turn, *calls):
    return (
        turn,
        "assistant",
        None,
        [(call_id, "echo", json.dumps({"say": say})) for call_id, say in calls],
        None,
    )


def result(turn, call_id, text="done"):
    return turn, "tool", text, None, call_id


PROBLEM_CASES = {
    "an earlier result": (
        [
            make_call_message(0, ("a", "x")),
            result(1, "a"),
            make_call_message(2, ("b", "${a}")),
            result(3, "b"),
        ],
        [],
    ),
    "no result": (
        [make_call_message(0, ("a", "x"), (None, "y"))],
        ["no_result", "no_result"],
    ),
    "no call": ([result(0, "a"), result(1, None)], ["orphan_result", "orphan_result"]),
    "two results": (
        [make_call_message(0, ("a", "x")), result(1, "a"), result(2, "a")],
        ["orphan_result"],
    ),
    "one id twice": (
        [make_call_message(0, ("a", "x"), ("a", "y")), result(1, "a")],
        ["no_result"],
    ),
    "a result first": (
        [result(0, "a"), make_call_message(1, ("a", "x"))],
        ["early_result"],
    ),
    "a cycle": (
        [
            make_call_message(0, ("a", "${b}"), ("b", "${a}")),
            result(1, "a"),
            result(1, "b"),
        ],
        ["cycle", "cycle"],
    ),
    "a later result": (
        [
            make_call_message(0, ("a", "${b}")),
            result(1, "a"),
            make_call_message(2, ("b", "x")),
            result(3, "b"),
        ],
        ["unresolved_reference"],
    ),
    "another tool": (
        [(0, "assistant", None, [("a", "shout", "{}")], None), result(1, "a")],
        ["unknown_tool"],
    ),
    "broken JSON": (
        [(0, "assistant", None, [("a", "echo", "{")], None), result(1, "a")],
        ["invalid_json"],
    ),
    "a number beyond any double": (
        make_call_with_result('{"n": 1e999}'),
        ["inexact_number"],
    ),
    "too many digits": (
        make_call_with_result(f'{{"n": {"7" * 40}}}'),
        ["inexact_number"],
    ),
    "exponents that survive": (
        make_call_with_result('{"n": [2.50E3, 0e0, 1e-7], "say": "1e999"}'),
        [],
    ),
    "a wrong argument": (
        [make_call_message(0, ("a", 5)), result(1, "a")],
        ["$.say: wrong type"],
    ),
}


def collect_transcripts(spark, conversations, **kwargs):
    rows = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    echo_schema = json.dumps({"properties": {"say": {"type": "string"}}})
    tools = create_df(
        spark,
        [("echo", echo_schema), ("echo", None), (None, "{}")],
        "name string, parameters string",
    )
    messages = with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA)
    ).selectExpr("*", "1 AS message")
    return (
        format_transcripts(messages, tools, **kwargs)
        .orderBy("conv_id", "part")
        .collect()
    )


@pytest.mark.parametrize(
    "schema, faults",
    [
        (ORDER, VALIDATION_CASES),
        (FILTER, FILTER_VALIDATION_CASES),
        (TAGS_SCHEMA, TAG_VALIDATION_CASES),
    ],
)
def test_validates_nested_values_at_any_depth(spark, schema, faults):
    df = create_df(
        spark,
        [(value, json.dumps(schema)) for value in faults],
        "value string, rules string",
    )
    errors_df = df.selectExpr(
        "value", validation_errors("parse_json(value)", parse_schema("rules"))
    )
    assert dict(errors_df.collect()) == faults


def test_random_schemas_match_reference_and_unsupported_schemas_fail_validation(spark):
    rng = random.Random(0)
    values = [
        4,
        3,
        0.9,
        0.7,
        "ab",
        "c",
        [],
        [6, "b", 1],
        {},
        {"a": 2, "ab": "ab", "c": [3]},
    ]
    cases = [(rng.choice(values), random_schema(rng, 3)) for _ in range(1500)]
    rows = [tuple(map(json.dumps, case)) for case in cases] + [
        ('"a"', schema) for schema in UNSUPPORTED_SCHEMAS
    ]
    df = create_df(spark, rows, "value string, rules string")
    actual = [
        row[0]
        for row in df.selectExpr(
            validation_errors("parse_json(value)", parse_schema("rules"))
        ).collect()
    ]
    assert [not errors for errors in actual[: len(cases)]] == [
        reference_is_valid(*case) for case in cases
    ]
    assert all("$: unsupported_schema" in errors for errors in actual[len(cases) :])


def test_deeply_nested_arguments_do_not_fail_the_job(spark):
    depths = [500, *range(996, 1002)]
    rows = collect_transcripts(
        spark,
        {depth: make_call_with_result("[" * depth + "]" * depth) for depth in depths},
    )
    assert all(
        "[" * depth + "]" * depth in row.transcript
        for depth, row in zip(depths, rows, strict=True)
    )
    assert rows[0].valid and not rows[-1].valid


@pytest.fixture(scope="module")
def checked(spark):
    return dict(
        zip(
            PROBLEM_CASES,
            collect_transcripts(
                spark,
                dict(enumerate(messages for messages, _ in PROBLEM_CASES.values())),
            ),
        )
    )


@pytest.mark.parametrize("name", PROBLEM_CASES)
def test_reports_problems_without_dropping_messages(checked, name):
    messages, expected_problems = PROBLEM_CASES[name]
    row = checked[name]
    assert [
        entry.problem for entry in row.problems
    ] == expected_problems and row.valid == (not expected_problems)
    assert (
        row.n_messages == len(json.loads(row.transcript)["messages"]) == len(messages)
    )


def test_transcript_matches_expected_json(spark):
    calls = [
        ("b", "echo", '{ "z": {"b": 1.50, "a": []}, "say": "${a}" }'),
        ("a", "echo", '{"say":"\\u00e9"}'),
    ]
    messages = [
        result(2, "b", "B"),
        (1, "assistant", "On it.", calls, None),
        result(3, "a", "A"),
    ]
    (row,) = collect_transcripts(
        spark, {7: [*messages, (0, "user", 'Say "é"\n', None, None), *messages]}
    )
    assert row[:6] == (7, 0, 4, 2, 2, True)
    assert row.transcript == (
        r'{"messages":[{"content":"Say \"é\"\n","role":"user"},{"content":"On it.","role":"assistant","tool_calls":['
        '{"arguments":{"say":"é"},"id":"a","name":"echo"},'
        '{"arguments":{"say":"${a}","z":{"a":[],"b":1.5}},"id":"b","name":"echo"}]},'
        '{"content":"A","role":"tool","tool_call_id":"a"},{"content":"B","role":"tool","tool_call_id":"b"}]}'
    )


def test_calls_are_topologically_sorted(spark):
    rng = random.Random(0)
    conversations = {}
    dependencies = {}
    for conv_id in range(20):
        dependencies[conv_id] = {
            f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.2]
            for n in range(30)
        }
        calls = [
            (call_id, " ".join(f"${{{dep}}}" for dep in deps))
            for call_id, deps in dependencies[conv_id].items()
        ]
        rng.shuffle(calls)
        conversations[conv_id] = [
            make_call_message(0, *calls),
            *(result(1, call_id) for call_id, _ in calls),
        ]
    for row in collect_transcripts(spark, conversations):
        call_message, *results = json.loads(row.transcript)["messages"]
        order = [call["id"] for call in call_message["tool_calls"]]
        assert row.valid and order == [message["tool_call_id"] for message in results]
        assert all(
            set(dependencies[row.conv_id][call_id]) <= set(order[:i])
            for i, call_id in enumerate(order)
        )


def test_splits_long_conversations_and_preserves_edge_case_messages(spark):
    long_messages = [(turn, "user", str(turn), [], None) for turn in range(25)]
    edge_case_messages = [
        (None, None, None, None, None),
        (1, "user", "x" * 500_000, None, None),
        (1, "user", "", [None], None),
    ]
    null_id_row, *rows = collect_transcripts(
        spark,
        {
            1: long_messages,
            None: edge_case_messages,
            2: [*long_messages, *long_messages, result(30, "a")],
        },
        part_turns=10,
    )
    parts = rows[:3]
    assert [(row.valid, row.n_parts) for row in rows] == [(True, 3)] * 3 + [
        (False, 3)
    ] * 3
    contents = [
        message["content"]
        for row in parts
        for message in json.loads(row.transcript)["messages"]
    ]
    assert [row.n_messages for row in parts] == [10, 10, 5] and contents == [
        str(turn) for turn in range(25)
    ]
    assert (
        null_id_row.n_messages == 3
        and json.loads(null_id_row.transcript)["messages"][-1] == {}
    )


def test_missing_tool_columns_and_empty_input(spark):
    messages_df = create_df(
        spark,
        [(1, 0, "user", "Hello")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    (row,) = format_transcripts(
        messages_df, create_df(spark, [], "name string, parameters string")
    ).collect()
    assert row.transcript == '{"messages":[{"content":"Hello","role":"user"}]}'
    assert collect_transcripts(spark, {}) == []


def test_query_reads_calls_and_tools_from_data_dir(spark, tmp_path):
    rows = [
        (conv_id, *message)
        for conv_id, arguments in enumerate(["{}", "[]"])
        for message in make_call_with_result(arguments)
    ]
    spark.createDataFrame(rows, MESSAGES_SCHEMA).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    tools = create_df(
        spark, [("echo", '{"type": "object"}')], "name string, parameters string"
    )
    tools.write.parquet(f"{tmp_path}/tools.parquet")
    result_df = queries.tool_call_transcripts(spark, str(tmp_path)).select(
        "conv_id", "n_linked", "valid"
    )
    assert sorted(result_df.collect()) == [(0, 1, True), (1, 1, False)]
