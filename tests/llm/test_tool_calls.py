"""All chats, tools and faults here are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, when

from gridlake.llm.json_schema import parse_strict_json, find_violations
from gridlake.llm.tool_calls import MESSAGE_COLUMNS, format_chats, link_tool_calls
from tests.llm.corpus import table, with_conflicting_columns

MESSAGES_SCHEMA = ", ".join(["conv_id long", *map(" ".join, MESSAGE_COLUMNS.items())])

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def call(call_id, *depends_on, name="add", arguments='{"x": 1}'):
    return call_id, name, arguments, list(depends_on)


def tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def tool_result_message(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def text_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


@pytest.fixture(scope="module")
def chats(spark) -> dict:
    rows = [
        text_message(1, 0, 'Add "é"\n'),
        text_message(1, 0, 'Add "é"\n'),
        tool_call_message(
            1,
            2,
            call("b", "a", arguments='{"y":{"q": 1.50, "p": null},\n"x": 2.0 }'),
            call("a"),
        ),
        tool_result_message(1, 1, "b", "early"),
        tool_result_message(1, 4, "a", "late"),
        text_message(1, 3, "done", "assistant"),
        tool_call_message(
            2, 0, call("a", "b"), call("b", "a"), call("c", "f"), call("d", name="sub")
        ),
        tool_call_message(
            2,
            1,
            call("d"),
            call("e", "d", arguments='{"x": 1} !'),
            call("f", arguments="{}"),
        ),
        *(tool_result_message(2, 2, call_id) for call_id in "abcdez"),
        tool_result_message(2, 3, "a", "again"),
        (None, None, None, None, None, None),
        text_message(None, 5, "x" * 10**6),
        text_message(None, 5, ""),
        tool_call_message(3, 0, None, (None, None, None, None)),
        tool_call_message(3, 1),
    ]
    messages_df = with_conflicting_columns(
        table(spark, rows, MESSAGES_SCHEMA), "position", "message", "calls"
    )
    return {row.conv_id: row for row in format_chats(messages_df, TOOLS).collect()}


def test_results_follow_their_calls_in_canonical_json(chats):
    first_call = {"id": "a", "name": "add", "arguments": {"x": 1}}
    second_call = {
        "id": "b",
        "name": "add",
        "arguments": {"x": 2, "y": {"p": None, "q": 1.5}},
    }
    expected = [
        {"role": "user", "content": 'Add "é"\n'},
        {
            "role": "assistant",
            "tool_calls": [first_call, second_call | {"depends_on": ["a"]}],
        },
        {"role": "tool", "tool_call_id": "a", "content": "late"},
        {"role": "tool", "tool_call_id": "b", "content": "early"},
        {"role": "assistant", "content": "done"},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert tuple(chats[1]) == (1, 0, 5, 2, [], canonical_json)


def test_reports_all_problems_without_dropping_messages(chats):
    assert sorted(chats[2].problems) == [
        "a cyclic_dependency",
        "a unlinked_result",
        "b cyclic_dependency",
        "c unknown_dependency",
        "d duplicate_id",
        "d unknown_tool",
        "e invalid_json",
        "f $.x: required",
        "f missing_result",
        "z unlinked_result",
    ]
    messages = json.loads(chats[2].chat)
    assert len(messages) == chats[2].n_messages == 9
    assert [tool_call["id"] for tool_call in messages[0]["tool_calls"]] == [
        "c",
        "d",
        "a",
        "b",
    ]


def test_handles_nulls_tied_turns_and_long_texts(chats):
    *tied_messages, last_message = json.loads(chats[None].chat)
    assert (
        sorted(len(message["content"]) for message in tied_messages) == [0, 10**6]
        and last_message == {}
    )
    assert (
        chats[3].chat
        == '[{"role":"assistant","tool_calls":[{},{}]},{"role":"assistant"}]'
    )


def test_topologically_sorts_reversed_dependency_chain(spark):
    chain = [
        call(f"c{n}", *(f"c{m}" for m in {n - 1, n // 2} if 0 <= m < n))
        for n in range(30)
    ]
    linked_df = link_tool_calls(
        table(spark, [tool_call_message(1, 0, *reversed(chain))], MESSAGES_SCHEMA),
        TOOLS,
    )
    assert {row.call_id: row.step for row in linked_df.collect()} == {
        f"c{n}": n for n in range(30)
    }


def test_splits_large_conversation_into_parts(spark, as_if_large):
    messages_df = spark.range(250).selectExpr(
        "7L AS conv_id", "id AS turn", "string(id) AS text"
    )
    parts = format_chats(messages_df, {}, part_size=100).orderBy("part").collect()
    assert [part.n_messages for part in parts] == [100, 100, 50]
    texts = [message["content"] for part in parts for message in json.loads(part.chat)]
    assert texts == [str(turn) for turn in range(250)]
    assert format_chats(messages_df.limit(0), TOOLS).isEmpty()


def violations_by_text(spark, texts, schema) -> dict:
    parsed = parse_strict_json(col("text"))
    df = table(spark, [(text,) for text in texts], "text string")
    return dict(
        df.select(
            "text", when(parsed.isNotNull(), find_violations(parsed, schema))
        ).collect()
    )


def test_reports_schema_violations(spark):
    item_schema = {"type": ["string", "null"], "minLength": 1, "maxLength": 2}
    properties = {
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["a", 1.0, None]},
        "tags": {"type": "array", "items": item_schema},
    }
    schema = {"type": "object", "properties": properties, "additionalProperties": False}
    expected = {
        '{"n": 2.0, "mode": 1, "tags": ["é", null]}': [],
        '{"mode": null}': [],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"n": "2", "N": 1}': ["$: additionalProperties", "$.n: type"],
        '{"n": 0.5, "mode": "1"}': ["$.n: type", "$.n: minimum", "$.mode: enum"],
        '{"n": 10, "tags": ["", 1, 2]}': [
            "$.n: maximum",
            "$.tags[]: minLength",
            "$.tags[]: type",
        ],
        '{"n": null, "tags": ["abc"]}': ["$.n: type", "$.tags[]: maxLength"],
        **dict.fromkeys(['{"n": 1, "n": 2}', "{}]", "{}}", "1, 2", "", None]),
    }
    assert violations_by_text(spark, expected, schema) == expected


@pytest.mark.parametrize(
    ("keyword", "argument", "valid", "invalid"),
    [
        ("const", {"a": 1, "b": None}, ['{"b": null, "a": 1.0}'], ['{"a": 1}', "null"]),
        ("exclusiveMinimum", 0, ["0.1", '"-1"'], ["0", "-1"]),
        ("exclusiveMaximum", 1, ["0.9", "true"], ["1.0"]),
        ("multipleOf", 0.1, ["0.3", "-7", '"0.35"'], ["0.35"]),
        ("multipleOf", 2, ["1e300"], ["9007199254740993"]),
        ("pattern", "[0-9]{2}$", ['"a12"', "5", "null"], ['"12a"', '""']),
        ("minItems", 1, ["[null]", "{}", '"[]"'], ["[]"]),
        ("maxItems", 1, ["[[1, 2]]"], ["[1, 2]"]),
        (
            "uniqueItems",
            True,
            ['[1, "1", true, null]', "[]"],
            ["[1, 1.0]", "[null, null]"],
        ),
        ("minProperties", 1, ['{"a": null}', "[]"], ["{}"]),
        ("maxProperties", 0, ["{}", "[1]"], ['{"a": 1}']),
        ("anyOf", [{"type": "string"}, {"type": "null"}], ['"a"', "null"], ["1", "[]"]),
        ("oneOf", [{"type": "integer"}, {"minimum": 2}], ["1", "2.5"], ["3", "1.5"]),
        ("not", {"required": ["a"]}, ["{}"], ['{"a": null}', "1"]),
        ("not", False, ["1", "null"], []),
    ],
)
def test_validates_single_keyword(spark, keyword, argument, valid, invalid):
    expected = dict.fromkeys(valid, []) | dict.fromkeys(invalid, [f"$: {keyword}"])
    assert violations_by_text(spark, expected, {keyword: argument}) == expected


def test_reports_ref_violations_at_instance_path(spark):
    point_ref = {"$ref": "#/$defs/geo~1point"}
    schema = {
        "$defs": {"geo/point": {"allOf": [{"type": "object"}, {"required": ["x"]}]}},
        "properties": {"start": point_ref, "via": {"items": point_ref}},
        "additionalProperties": {"type": "string"},
    }
    expected = {
        '{"start": {"x": 1}, "via": [], "n": "a"}': [],
        '{"start": 1, "via": [{}], "n": 2}': [
            "$.start: type",
            "$.via[].x: required",
            "$.*: type",
        ],
    }
    assert violations_by_text(spark, expected, schema) == expected


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"anyOf": [{"patternProperties": {}}]}, "patternProperties"),
        ({"$ref": "other.json#/a"}, "remote"),
        (
            {"$defs": {"a": {"items": {"$ref": "#/$defs/a"}}}, "$ref": "#/$defs/a"},
            "recursive",
        ),
    ],
)
def test_rejects_unsupported_schema(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        violations_by_text(spark, [], schema)
