"""Parsing and type inference for CSV cells. Expressions are passed and returned as SQL strings."""

from __future__ import annotations

from gridlake.functions.expressions import literal

# Tokens treated as missing values in source deliveries and in a layer's CSV tables.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "None", "NaN", "nan")

# MISSING_TOKENS plus the variants written by spreadsheets, databases and C libraries.
ALL_MISSING_TOKENS = (
    *MISSING_TOKENS,
    *("n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "null"),
    *("-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Strict format for each type. Spark's casts also accept padding, type suffixes and partial dates.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?",
    "boolean": r"true|True|TRUE|false|False|FALSE",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def regex_full_match(text: str, pattern: str) -> str:
    """Check whether a regex matches the entire string, including any trailing newline."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def token_to_null(cell: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """Replace missing-value tokens with null. Tokens must not contain commas."""
    # IN would generate five times as much code, making wide tables fall back to interpreted mode.
    return f"if(find_in_set({cell}, {literal(','.join(tokens))}) > 0, NULL, {cell})"


def parse_cell(cell: str, data_type: str) -> str:
    """Cast the cell to ``data_type``, or return null if it is not valid for that type."""
    if data_type == "string":
        return cell
    return f"if({regex_full_match(cell, TYPE_PATTERNS[data_type])}, try_cast({cell} AS {data_type}), NULL)"


def infer_cell_type(cell: str, candidate_types: tuple[str, ...]) -> str:
    """Return the first candidate type the cell parses as, else ``string``. Null stays null."""
    when_clauses = " ".join(
        f"WHEN {parse_cell(cell, data_type)} IS NOT NULL THEN '{data_type}'"
        for data_type in candidate_types
    )
    return f"CASE WHEN {cell} IS NULL THEN NULL {when_clauses} ELSE 'string' END"


def infer_column_type(cell_types: set[str]) -> str:
    """Infer a column's type from its cell types. A column with no values defaults to ``double``."""
    if len(cell_types) == 1:
        return next(iter(cell_types))
    return "double" if cell_types <= {"bigint", "double"} else "string"
