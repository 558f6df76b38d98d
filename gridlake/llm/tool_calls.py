"""Serialize chats with tool calls to canonical JSON, using only DataFrame functions.

Calls and results are hash-joined on conversation and call id. Each message's calls are sorted
topologically, each result is placed after the message that made the call, and arguments are
validated against the tool's schema. Invalid records are kept and their problems are reported.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    when,
)

from gridlake.functions.expressions import aliased_exprs
from gridlake.llm.json_schema import Schema, parse_strict_json, find_violations
from gridlake.llm.tables import stored
from gridlake.operators.columns import derive
from gridlake.operators.joins import keyed_join
from gridlake.operators.sequences import Sequences

MESSAGE_COLUMNS = {
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": (
        "array<struct<id string, name string, arguments string, depends_on array<string>>>"
    ),
    "tool_call_id": "string",
}

# Identify and order messages by conversation, turn (nulls last) and a content hash as tiebreaker.
MESSAGE_KEYS = ["conv_id", "position", "message"]
LAST_POSITION = 2**63 - 1


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per tool call, with its ``step`` in the message, ``result`` and ``problems``.

    See :func:`format_chats` for the input schema and problem codes.
    """
    return _join_calls_to_results(_normalize_messages(messages), tools).selectExpr(
        *("conv_id", "turn", "step", "call_id", "name"),
        "to_json(arguments) AS arguments",
        "result.text AS result",
        "problems",
    )


def format_chats(
    messages: DataFrame, tools: Mapping[str, Schema], part_size: int = 1000
) -> DataFrame:
    """Serialize each conversation to ``chat``, a compact JSON array of messages with sorted keys.

    ``messages`` has a ``conv_id`` and the ``MESSAGE_COLUMNS``; missing message columns default to
    null and extra columns are ignored. A message with a ``tool_call_id`` is the result of that
    call. ``tools`` maps each tool name to the JSON Schema of its arguments. Within a message, a
    call is ordered after those it ``depends_on``. It may also depend on calls in earlier messages.

    Each conversation yields one row with ``part`` 0. Conversations over ``part_size`` messages are
    split into numbered parts, never separating a call from its result. ``problems`` lists, by call
    id: ``unknown_tool``, ``invalid_json`` (the arguments remain a string), each schema violation,
    ``missing_result``, ``duplicate_id`` (the id resolves to the first call), ``cyclic_dependency``
    (these calls sort last), ``unknown_dependency``, and ``unlinked_result`` (a duplicate or
    orphaned result, which keeps its original position).

    Identical rows are deduplicated. Messages in the same turn are ordered deterministically, and
    null turns sort last. Null fields are omitted. A null ``conv_id`` is treated as a regular key.
    """
    normalized_df = _normalize_messages(messages)
    calls = stored(
        _join_calls_to_results(normalized_df, tools).selectExpr(
            *MESSAGE_KEYS,
            "result.message AS answer",
            """struct(
                step,
                to_json(struct(arguments, depends_on, call_id AS id, name)) AS call,
                if(result IS NULL, NULL, to_json(struct(
                    result.text AS content, result.role AS role, call_id AS tool_call_id
                ))) AS result,
                transform(problems, problem -> concat_ws(' ', call_id, problem)) AS problems
            ) AS written""",
        )
    )
    calls_by_message = calls.groupBy(*MESSAGE_KEYS).agg(
        *aliased_exprs(calls="sort_array(collect_list(written))")
    )
    matched_results = calls.filter("answer IS NOT NULL").selectExpr(
        "conv_id", "answer AS message"
    )
    remaining_messages = keyed_join(
        normalized_df, matched_results, ["conv_id", "message"], "left_anti"
    )
    message_json_expr = """to_json(struct(
        text AS content, role, tool_call_id,
        transform(calls.call, call -> parse_json(call)) AS tool_calls))"""
    exchanges = keyed_join(
        remaining_messages, calls_by_message, MESSAGE_KEYS, "left"
    ).selectExpr(
        *MESSAGE_KEYS,
        f"array({message_json_expr}) || coalesce(array_compact(calls.result), array()) AS lines",
        "coalesce(array_size(calls), 0) AS n_calls",
        """coalesce(
            flatten(calls.problems), array_compact(array(tool_call_id || ' unlinked_result'))
        ) AS problems""",
    )
    numbered_df = Sequences.of(normalized_df, ["conv_id"], "position").running(
        exchanges, {"number": ("sum", "1")}, include_current=True, then_by=["message"]
    )
    return (
        numbered_df.groupBy(
            "conv_id", *aliased_exprs(part=f"(number - 1) DIV {part_size:d}")
        )
        .agg(
            *aliased_exprs(
                ordered="sort_array(collect_list(struct(number, lines, problems)))",
                n_messages="sum(size(lines))",
                n_calls="sum(n_calls)",
            )
        )
        .selectExpr(
            *("conv_id", "part", "n_messages", "n_calls"),
            "flatten(ordered.problems) AS problems",
            "'[' || array_join(flatten(ordered.lines), ',') || ']' AS chat",
        )
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    cast_exprs = {
        name: f"CAST({name if name in messages.columns else 'NULL'} AS {data_type})"
        for name, data_type in MESSAGE_COLUMNS.items()
    }
    return stored(
        derive(
            messages.select("conv_id", *aliased_exprs(**cast_exprs)).distinct(),
            position=f"coalesce(turn, {LAST_POSITION}L)",
            message=f"xxhash64(to_json(struct({', '.join(MESSAGE_COLUMNS)})))",
        )
    )


def _order_calls_by_dependency(normalized_df: DataFrame) -> DataFrame:
    """Explode calls and assign each a ``step``, ordered by dependency depth, then original order.

    Each pass assigns a level to calls whose dependencies all have one. Cyclic calls never get a level.
    """
    dependencies_expr = """transform(tool_calls, call -> filter(
        transform(
            coalesce(call.depends_on, array()), id -> int(array_position(tool_calls.id, id)) - 1),
        index -> index >= 0))"""
    levels_expr = """aggregate(needs, array_repeat(int(NULL), size(needs)), (known, pass) -> if(
        forall(known, level -> level IS NOT NULL),
        known,
        transform(needs, own -> if(
            exists(own, index -> known[index] IS NULL),
            NULL,
            coalesce(array_max(transform(own, index -> known[index])) + 1, 0)))))"""
    sorted_calls_expr = """sort_array(transform(levels, (level, index) ->
        struct(level IS NULL AS is_cyclic, level, index, tool_calls[index] AS call)))"""
    return (
        derive(
            derive(
                normalized_df.filter("size(tool_calls) > 0"), needs=dependencies_expr
            ),
            levels=levels_expr,
        )
        .selectExpr(
            *MESSAGE_KEYS, "turn", f"posexplode({sorted_calls_expr}) AS (step, entry)"
        )
        .selectExpr(*MESSAGE_KEYS, "turn", "step", "entry.is_cyclic", "entry.call.*")
        .withColumnsRenamed({"id": "call_id", "arguments": "raw_arguments"})
    )


def _join_calls_to_results(
    normalized_df: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    calls = stored(_order_calls_by_dependency(normalized_df))
    join_keys = ["conv_id", "call_id"]
    first_calls = (
        calls.filter("call_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(*aliased_exprs(owner="min(struct(position, message, step))"))
        .hint("shuffle_hash")
    )
    first_results = (
        normalized_df.filter(
            "tool_call_id IS NOT NULL AND coalesce(array_size(tool_calls), 0) = 0"
        )
        .groupBy("conv_id", *aliased_exprs(call_id="tool_call_id"))
        .agg(*aliased_exprs(first_result="min(struct(position, message, role, text))"))
        .hint("shuffle_hash")
    )
    dependencies = calls.selectExpr(
        *MESSAGE_KEYS, "step", "explode(depends_on) AS call_id"
    )
    unmet_dependencies = (
        keyed_join(dependencies, first_calls, join_keys, "left")
        .filter(
            "owner IS NULL OR (owner.position, owner.message) > (position, message)"
        )
        .selectExpr(*MESSAGE_KEYS, "step", "true AS is_unmet")
        .distinct()
    )
    joined_df = keyed_join(
        keyed_join(calls, first_calls, join_keys, "left"),
        first_results,
        join_keys,
        "left",
    )
    joined_df = derive(
        keyed_join(joined_df, unmet_dependencies, [*MESSAGE_KEYS, "step"], "left"),
        is_duplicate="owner != struct(position, message, step)",
        result="if(owner = struct(position, message, step), first_result, NULL)",
    ).withColumn("parsed", parse_strict_json(col("raw_arguments")))

    error_checks = {
        "unknown_tool": ~col("name").isin(list(tools)).eqNullSafe(True),
        "invalid_json": col("parsed").isNull(),
        "missing_result": col("first_result").isNull(),
        "duplicate_id": col("is_duplicate"),
        "cyclic_dependency": col("is_cyclic"),
        "unknown_dependency": col("is_unmet"),
    }
    error_codes = array_compact(
        array(*(when(failed, code) for code, failed in error_checks.items()))
    )
    return joined_df.withColumns(
        {
            "problems": concat(error_codes, _argument_violations(tools)),
            "arguments": coalesce("parsed", col("raw_arguments").cast("variant")),
            "depends_on": expr(
                "nullif(sort_array(array_distinct(depends_on)), array())"
            ),
        }
    )


def _argument_violations(tools: Mapping[str, Schema]) -> Column:
    parsed_args = col("parsed")
    violations_by_tool = [
        when(
            (col("name") == name) & parsed_args.isNotNull(),
            find_violations(parsed_args, schema),
        )
        for name, schema in tools.items()
    ]
    return coalesce(*violations_by_tool, array().cast("array<string>"))
