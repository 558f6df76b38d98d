"""Helpers for building column expressions as SQL strings.

A SQL string takes one JVM call, whereas the ``Column`` API makes several per operator. On an
80-column table, this reduces plan construction from seconds to milliseconds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def literal(text: str) -> str:
    """Format text as a SQL string literal, escaping ``${`` to prevent variable substitution."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"


def literal_list(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))


def aliased_exprs(**expressions: str | Column) -> list[Column]:
    """Build columns for ``select`` or ``agg``, using each keyword as the alias."""
    return [
        (
            F.expr(f"{expr} AS {quoted(name)}")
            if isinstance(expr, str)
            else expr.alias(name)
        )
        for name, expr in expressions.items()
    ]
