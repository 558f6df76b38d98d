"""Detection of malformed CSV files that would lose rows or cells when read.

Spark's reader drops extra fields and reads an unclosed quoted field to the end of the file.
Quoting is broken if a quoted field is never closed, or text follows its closing quote. Records
with too few fields are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.cells import ALL_MISSING_TOKENS, regex_full_match, token_to_null
from gridlake.functions.expressions import literal, aliased_exprs
from gridlake.operators.columns import derive
from gridlake.operators.skew import repartition_if_small
from gridlake.sources.deliveries import WITHOUT_BYTE_ORDER_MARK, unquote_field

# Possessive quantifiers prevent a regex stack overflow on long cells.
OPEN_FIELD = r'"(?:[^"]++|"")*+'
FIELD = rf'(?:{OPEN_FIELD}"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
RECORD = f"{FIELD}(?:,{FIELD})*+"
LINE_END = r"\r?\n"


class MalformedCsvError(ValueError):
    """Raised when a file has broken quoting or a record with more fields than its header."""


def find_malformed_files(
    spark: SparkSession, path: str, n_columns: int, multiline: bool
) -> DataFrame:
    """Return the ``file`` and ``reason`` for each error in CSVs with ``n_columns`` header fields.

    Lines are first validated independently, without a shuffle. If ``multiline`` is set, only the
    files that fail this check are sorted by line to resolve cells that span multiple lines.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )
    line_reason = _reject_reason_expr(
        f"NOT ({_ends_inside_quotes('line')} <=> 0)",
        f"{_count_separators('line')} >= {n_columns}",
    )
    line_errors = lines.select("file", *aliased_exprs(reason=line_reason)).dropna()
    if not multiline:
        return line_errors

    candidates = derive(lines, number="monotonically_increasing_id()").filter(
        f"""contains(line, '"') OR size(split(line, ',')) > {n_columns}"""
    )
    records = _with_parser_state(
        candidates.join(line_errors.select("file").distinct(), "file")
    )
    reason = _reject_reason_expr("any(is_broken)", f"sum(separators) >= {n_columns}")
    return (
        records.groupBy("file", "record")
        .agg(*aliased_exprs(reason=reason))
        .drop("record")
        .dropna()
    )


def _with_parser_state(lines: DataFrame) -> DataFrame:
    """Add ``record``, ``separators`` and ``is_broken`` to each line based on the preceding lines.

    Each line preserves, toggles or overwrites the inside-quotes state. The current state is
    therefore given by the most recent overwrite and the parity of the toggles since then.
    """
    window = "OVER (PARTITION BY file ORDER BY block, number)"
    continued = """('"' || line)"""
    lines = derive(
        lines,
        from_outside=_ends_inside_quotes("line"),
        from_inside=_ends_inside_quotes(continued),
    )
    lines = derive(lines, flips=f"count_if(from_outside > from_inside) {window}")
    reset = "if(from_outside != from_inside, NULL, coalesce(from_outside, from_inside) + flips)"
    lines = derive(
        lines, is_open=f"(coalesce(last({reset}, true) {window}, 0) + flips) % 2 = 1"
    )
    return derive(
        derive(lines, continues=f"lag(is_open, 1, false) {window}"),
        record=f"count_if(NOT continues) {window}",
        separators=_count_separators(f"if(continues, {continued}, line)"),
        is_broken=f"""if(continues, from_inside, from_outside) IS NULL
            OR is_open AND lead(number) {window} IS NULL""",
    )


def _ends_inside_quotes(line: str) -> str:
    """Build a SQL expression: 1 if the line ends inside quotes, 0 if not, null if malformed.

    Assumes the line starts at a field boundary.
    """
    return f"""CASE WHEN NOT contains({line}, '"') OR {regex_full_match(line, RECORD)} THEN 0
        WHEN {regex_full_match(line, f"(?:{FIELD},)*+{OPEN_FIELD}")} THEN 1 END"""


def _count_separators(line: str) -> str:
    return f"regexp_count({line}, {literal(rf'\G{FIELD},')})"


def _reject_reason_expr(has_broken_quoting: str, has_extra_fields: str) -> str:
    return f"CASE WHEN {has_broken_quoting} THEN 'broken_quoting' WHEN {has_extra_fields} THEN 'surplus_fields' END"


def parse_whole_files(deliveries: DataFrame) -> DataFrame:
    """Parse each delivered file as multiline CSV, rejecting the entire file if it is malformed.

    Adds ``status``: ``empty``, ``broken_quoting``, ``surplus_fields`` or ``loaded``. Loaded files
    also get ``header`` and ``records``; missing-value tokens in the records are converted to null.
    """
    raw_records = f"regexp_extract_all(text, {literal(rf'\G({RECORD}){LINE_END}')})"
    raw_fields = f"regexp_extract_all(record || ',', {literal(rf'\G({FIELD}),')})"
    files = repartition_if_small(deliveries, by="file_id")
    files = derive(files, text=f"{WITHOUT_BYTE_ORDER_MARK} || '\\r\\n'")
    parsed = derive(
        files,
        is_broken=f"NOT {regex_full_match('text', f'(?:{RECORD}{LINE_END})*+')}",
        rows=f"""transform(filter({raw_records}, record -> record != ''),
            record -> transform({raw_fields}, field -> {unquote_field("field")}))""",
    )
    reason = _reject_reason_expr(
        "is_broken", "exists(rows, row -> size(row) > size(rows[0]))"
    )
    cells = f"transform(row, cell -> {token_to_null('cell', ALL_MISSING_TOKENS)})"
    records = f"transform(slice(rows, 2, size(rows)), row -> {cells})"
    return derive(
        derive(
            parsed, status=f"coalesce({reason}, if(size(rows) = 0, 'empty', 'loaded'))"
        ),
        header="if(status = 'loaded', rows[0], NULL)",
        records=f"if(status = 'loaded', {records}, NULL)",
    ).drop("text", "is_broken", "rows")
