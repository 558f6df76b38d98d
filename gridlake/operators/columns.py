"""Projections, filters and derived columns. None of these triggers a shuffle.

Throughout the operators package, a value is *missing* if it is null or NaN.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    NumericType,
    StringType,
    StructType,
)

from gridlake.functions.cells import parse_cell
from gridlake.functions.expressions import literal_list, quoted

FLOATING_TYPES = ("float", "double")

# The column types that can losslessly hold a fill value of each Python type.
FILL_VALUE_TYPES = {
    str: StringType,
    bool: BooleanType,
    int: NumericType,
    float: FractionalType,
}


def standardize_name(name: str) -> str:
    """Trim and lowercase a name, replacing spaces with underscores."""
    return name.strip().lower().replace(" ", "_")


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, ignoring case as Spark does."""
    duplicates = sorted(
        name for name, n in Counter(map(str.lower, names)).items() if n > 1
    )
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Standardize all column names, leaving values unchanged."""
    names = [standardize_name(name) for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark includes NaN in counts and averages."""
    float_cols = [name for name, dtype in df.dtypes if dtype in FLOATING_TYPES]
    return derive(
        df, **{n: f"if(isnan({quoted(n)}), NULL, {quoted(n)})" for n in float_cols}
    )


def to_null_mask(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the given columns with a mask: null where the value is missing, otherwise 0."""
    mask_exprs = {name: f"if({quoted(name)} IS NULL, NULL, 0L)" for name in columns}
    return derive(nan_to_null(df), **mask_exprs)


def try_cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``types``, skipping absent columns. Values that cannot be cast become null."""
    cast_exprs = {}
    for name, source_type in df.dtypes:
        target_type = types.get(name, source_type)
        column = quoted(name)
        cast_expr = f"try_cast({column} AS {target_type})"
        if source_type == target_type:
            continue
        if source_type == "string" and target_type in ("bigint", "double", "date"):
            cast_exprs[name] = parse_cell(column, target_type)
        elif target_type == "bigint":
            cast_exprs[name] = f"if({cast_expr} = {column}, {cast_expr}, NULL)"
        else:
            cast_exprs[name] = f"try_cast(CAST({column} AS string) AS {target_type})"
    return derive(df, **cast_exprs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, adding absent columns as null."""
    types = {field.name: field.dataType.simpleString() for field in schema}
    if df.dtypes == list(types.items()):
        return df
    absent_cols = {
        n: f"CAST(NULL AS {dtype})" for n, dtype in types.items() if n not in df.columns
    }
    return select_columns(
        derive(try_cast_columns(df, types), **absent_cols), schema.names
    )


def fill_missing(
    df: DataFrame, values: Mapping[str, str | bool | int | float]
) -> DataFrame:
    """Fill missing values in the given columns.

    Raises ``TypeError`` on a type mismatch, which ``DataFrame.fillna`` would silently skip.
    """
    for name, value in values.items():
        data_type = df.schema[name].dataType
        if not isinstance(data_type, FILL_VALUE_TYPES[type(value)]):
            raise TypeError(
                f"cannot fill {data_type.simpleString()} column {name} with {value!r}"
            )
    return df.fillna({quoted(name): values[name] for name in values}) if values else df


def alias_column(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Append a copy of a column under another name."""
    return derive(df, **{alias: quoted(column)})


def with_threshold_flag(
    df: DataFrame, column: str, threshold: float, flag_col: str
) -> DataFrame:
    """Append ``flag_col``: 1 where ``column <= threshold``, 0 where it is greater or missing."""
    return derive(df, **{flag_col: f"if({quoted(column)} <= {threshold!r}, 1L, 0L)"})


def with_column_delta(
    df: DataFrame, left_col: str, right_col: str, delta_col: str
) -> DataFrame:
    """Append ``left_col - right_col`` as ``delta_col``, which is missing if either input is."""
    return derive(df, **{delta_col: f"{quoted(left_col)} - {quoted(right_col)}"})


def drop_missing_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``. Supports predicate pushdown."""
    types = dict(df.dtypes)
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"NOT isnan({quoted(name)})"
        for name in columns
        if types[name] in FLOATING_TYPES
    ]
    return df.filter(" AND ".join(predicates) or "true")


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns in the given order. Unknown names raise an error."""
    return df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop the given columns, ignoring unknown names."""
    return select_columns(df, (name for name in df.columns if name not in columns))


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names. Booleans, dates and timestamps are not numeric."""
    names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in names if name not in exclude]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names."""
    names = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    return [name for name in names if name not in exclude]


def build_feature_matrix(
    df: DataFrame, label_col: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Select the numeric columns as doubles with missing values set to 0, followed by the label."""
    feature_cols = numeric_columns(df, exclude={label_col, *exclude})
    feature_exprs = [
        f"if({name} IS NULL, 0D, double({name})) AS {name}"
        for name in map(quoted, feature_cols)
    ]
    return nan_to_null(df).selectExpr(*feature_exprs, quoted(label_col))


def packed(columns: Sequence[str], value_type: str) -> str:
    """Return a SQL expression that packs the columns into an array of ``value_type``."""
    values = ", ".join(f"CAST({quoted(name)} AS {value_type})" for name in columns)
    return f"CAST(array({values}) AS array<{value_type}>)"


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, /, **id_exprs: str
) -> DataFrame:
    """Unpivot to one row per cell with ``id_exprs``, ``column_no`` and ``value`` as ``value_type``.

    Columns are identified by their index in ``columns`` until :func:`resolve_column_names` is
    called, which keeps intermediate grouping keys small.
    """
    melted_df = df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in id_exprs.items()],
        f"posexplode({packed(columns, value_type)}) AS (column_no, value)",
    )
    return nan_to_null(melted_df)


def exact_sort_keys(df: DataFrame, column: str) -> tuple[str, str]:
    """Return (double, int) SQL sort keys that together preserve a numeric column's exact order.

    A double holds only the upper 53 bits of a bigint, so the lower 11 go in the integer.
    """
    name = quoted(column)
    if dict(df.dtypes)[column] == "bigint":
        return f"double(shiftright({name}, 11))", f"int({name} & 2047)"
    return f"double({name})", "0"


def melt_with_sort_keys(
    df: DataFrame, columns: Sequence[str], /, **id_exprs: str
) -> DataFrame:
    """Unpivot like :func:`melt`, with :func:`exact_sort_keys` as ``value`` and ``value_rest``."""
    sort_keys = [exact_sort_keys(df, name) for name in columns]
    # Two primitive arrays avoid allocating an object per cell.
    packed_df = df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in id_exprs.items()],
        f"CAST(array({', '.join(high for high, _ in sort_keys)}) AS array<double>) AS _values",
        f"CAST(array({', '.join(low for _, low in sort_keys)}) AS array<int>) AS _rests",
    )
    melted_df = packed_df.selectExpr(
        *id_exprs, "_rests", "posexplode(_values) AS (column_no, value)"
    )
    return nan_to_null(derive(melted_df, value_rest="_rests[column_no]").drop("_rests"))


def column_name_at(columns: Sequence[str], index_expr: str = "column_no") -> str:
    """Return a SQL expression that maps a melted table's column index to the column name."""
    return f"get(CAST(array({literal_list(columns)}) AS array<string>), {index_expr})"


def resolve_column_names(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace a report's ``column_no`` with a leading ``column_name``."""
    return report.selectExpr(f"{column_name_at(columns)} AS column_name", "*").drop(
        "column_no"
    )


def reindex_by_columns(
    report: DataFrame, columns: Sequence[str], **defaults: float
) -> DataFrame:
    """Add ``column_name`` and a row for each unreported column, filling nulls from ``defaults``."""
    names_df = report.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS column_no", f"{column_name_at(columns, 'int(id)')} AS column_name"
    )
    # Safe to broadcast: the report has a fixed number of rows per column.
    reindexed_df = names_df.join(broadcast(report), "column_no", "left")
    return reindexed_df.fillna(defaults) if defaults else reindexed_df


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
