"""Parsing of delivered CSV files, stored as rows of ``file_id``, ``dataset`` and ``csv_text``.

Spark's CSV reader applies the first file's header to every file in a directory. Column names and
order vary between deliveries, and errors must be reported by file and line, so they are parsed
with Spark's string functions instead. Each record is a single line with RFC 4180 quoting.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridlake.functions.cells import (
    TYPE_PATTERNS,
    regex_full_match,
    parse_cell,
    token_to_null,
)
from gridlake.functions.expressions import literal, literal_list
from gridlake.operators.columns import derive, union_tables
from gridlake.operators.skew import repartition_if_small

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINE_END = r"\r?\n"

# Matches one field. Possessive quantifiers prevent a regex stack overflow on long cells.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

WITHOUT_BYTE_ORDER_MARK = (
    f"if(startswith(csv_text, '{BYTE_ORDER_MARK}'), substring(csv_text, 2), csv_text)"
)
LINES = f"split({WITHOUT_BYTE_ORDER_MARK}, {literal(LINE_END)})"

QUARANTINE_COLUMNS = ["file_id", "line_no", "dataset", "reason", "line"]


def read_deliveries(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each dataset's path or glob as deliveries, hashing the file path for ``file_id``.

    Each file is loaded into a single row. Use ``read_csv`` for files of hundreds of megabytes.
    """
    return union_tables(
        spark.read.text(path, wholetext=True).selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            f"{literal(dataset)} AS dataset",
            "_metadata.file_path AS file_name",
            "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
            "value AS csv_text",
        )
        for dataset, path in paths.items()
    )


def normalize_name_expr(raw_name: str) -> str:
    """Build a SQL expression to trim and lowercase a name and replace spaces with underscores."""
    return f"replace(lower(btrim({raw_name}, {literal(string.whitespace)})), ' ', '_')"


def with_header_line(deliveries: DataFrame) -> DataFrame:
    """Add each file's first line as ``header_line``, without splitting the rest."""
    header_pattern = literal(rf"\A{BYTE_ORDER_MARK}?+([^\n]*?)(?:{LINE_END}|\z)")
    return derive(deliveries, header_line=f"regexp_extract(csv_text, {header_pattern})")


def with_header(deliveries: DataFrame) -> DataFrame:
    """Add each file's normalized column names as the array column ``header``."""
    names = _split_fields("header_line", normalize_name_expr("field"))
    return derive(
        with_header_line(deliveries), header=f"if(header_line = '', array(), {names})"
    )


def records(deliveries: DataFrame, *, header_lines: bool = False) -> DataFrame:
    """Explode files into one row per non-empty data line, plus headers if ``header_lines`` is set.

    ``line_no`` starts at 1 for the header. ``cells`` holds the unquoted fields in ``header``
    order, with null for missing-value tokens; short lines are not padded. ``reason`` is
    ``broken_quoting`` or ``surplus_fields`` for malformed lines, and null otherwise.
    """
    lines = (
        with_header(repartition_if_small(deliveries, by="file_id"))
        .selectExpr(
            "file_id",
            "dataset",
            "header",
            f"posexplode({LINES}) AS (lines_before, line)",
        )
        .filter(f"if(lines_before = 0, {header_lines}, line != '')")
    )
    has_valid_quoting = f"""NOT contains(line, '"') OR {regex_full_match("line", f"{FIELD}(?:,{FIELD})*+")}"""
    return lines.selectExpr(
        "file_id",
        "lines_before + 1L AS line_no",
        "dataset",
        "header",
        "line",
        f"if({has_valid_quoting}, {_split_fields('line', token_to_null('field'))}, NULL) AS cells",
    ).selectExpr(
        "*",
        """CASE WHEN cells IS NULL THEN 'broken_quoting'
                WHEN size(cells) > size(header) THEN 'surplus_fields' END AS reason""",
    )


def unquote_field(field: str) -> str:
    """Build a SQL expression to unquote and unescape a well-formed field."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped}, {field})"""


def _split_fields(line: str, field_expr: str) -> str:
    """Build a SQL expression to split a line and apply ``field_expr`` to each unquoted ``field``."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({FIELD}),')})"
    unquoted = f"transform({raw_fields}, f -> {unquote_field('f')})"
    fields = f"""if(contains({line}, '"'), {unquoted}, split({line}, ','))"""
    return f"transform({fields}, field -> {field_expr})"


def header_indices_expr(names: Iterable[str]) -> str:
    """Build a SQL expression for each name's first zero-based index in ``header``, -1 if absent."""
    return f"transform(array({literal_list(names)}), name -> int(array_position(header, name)) - 1)"


def to_typed_columns(
    lines: DataFrame, types: Mapping[str, str], keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse records into typed columns, preceded by the pass-through columns in ``keep``.

    ``header`` is not required if the records already have the column indices in ``places``.
    """
    if "places" not in lines.columns:
        lines = derive(lines, places=header_indices_expr(types))
    cell_exprs = [f"get(cells, places[{i}]) AS _cell_{i}" for i in range(len(types))]
    cast_exprs = [
        parse_cell(f"_cell_{i}", data_type)
        for i, data_type in enumerate(types.values())
    ]
    return (
        lines.selectExpr(*keep, *cell_exprs)
        .selectExpr(*keep, *cast_exprs)
        .toDF(*keep, *types)
    )


def validate_records(
    deliveries: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Parse the records of the datasets in ``schemas`` and validate their cell types.

    A type mismatch sets ``reason`` to ``bad_value``, with the first invalid cell reported in
    ``column_name`` and ``cell``.
    """
    fields = [
        (dataset, field) for dataset, schema in schemas.items() for field in schema
    ]
    cases = ["WHEN cell IS NULL THEN false"]
    for data_type in TYPE_PATTERNS:
        columns = [
            f"{d}.{f.name}" for d, f in fields if f.dataType.simpleString() == data_type
        ]
        if columns:
            has_type = f"concat(dataset, '.', header[at]) IN ({literal_list(columns)})"
            cases.append(
                f"WHEN {has_type} THEN {parse_cell('cell', data_type)} IS NULL"
            )
    invalid_flags = (
        f"transform(cells, (cell, at) -> CASE {' '.join(cases)} ELSE false END)"
    )
    lines = records(deliveries.filter(f"dataset IN ({literal_list(schemas)})"))
    first_invalid_index = (
        f"if(reason IS NULL, int(array_position({invalid_flags}, true)), 0) - 1"
    )
    return derive(
        derive(lines, _misfit=first_invalid_index),
        reason="if(_misfit >= 0, 'bad_value', reason)",
        column_name="get(header, _misfit)",
        cell="get(cells, _misfit)",
    ).drop("_misfit")
