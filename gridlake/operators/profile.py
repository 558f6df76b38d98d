"""Data profiling and quality checks. Each scans the table once, regardless of column count."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlake.functions.expressions import literal, aliased_exprs, quoted
from gridlake.functions.fingerprints import row_fingerprint
from gridlake.operators.columns import (
    column_name_at,
    derive,
    drop_missing_rows,
    reindex_by_columns,
    select_columns,
    nan_to_null,
    union_tables,
    text_columns,
)
from gridlake.operators.ordering import row_number_expr
from gridlake.operators.skew import group_partition_expr
from gridlake.operators.summaries import summarize, weighted_count
from gridlake.workspace import written

FIXED_WIDTH_TYPES = (
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
)

# Approximate bytes of string data that a task deduplicates at a time.
MAX_COMPARED_TEXT_BYTES = 32 << 20

# Approximate bytes of partial value counts that a task buffers before flushing them.
COUNTED_BYTES = 64 << 20


def run_check_per_table(
    tables: Mapping[str, DataFrame], check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a check on each table and union the reports, labelled by ``table_name``."""
    return union_reports({name: check(table) for name, table in tables.items()})


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports that share a schema, prepending a ``table_name`` column."""
    return union_tables(
        report.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, report in reports.items()
    )


def aggregate_per_column(
    table: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``column_name`` and group, with the SQL aggregates from ``build_aggs``."""

    def build_struct_expr(column: str) -> str:
        fields = {"column_name": literal(column), **build_aggs(column)}
        return (
            f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
        )

    group_cols = [quoted(name) for name in by]
    wide = table.groupBy(*group_cols).agg(
        *aliased_exprs(_rows=f"array({', '.join(map(build_struct_expr, columns))})")
    )
    return wide.selectExpr(*group_cols, "inline_outer(_rows)")


def shape(table: DataFrame) -> DataFrame:
    """Return the table's ``n_rows`` and ``n_columns``."""
    return table.selectExpr("count(*) AS n_rows", f"{len(table.columns)}L AS n_columns")


def duplicate_rows(
    table: DataFrame, group: str | None = None, *, stored_by: str | None = None
) -> DataFrame:
    """Count ``n_rows``, extra copies (``n_duplicates``) and distinct duplicates (``n_repeated``).

    Missing values compare equal. Rows are compared by fingerprint, so only 16 bytes per row are
    shuffled. If the table was just joined on a column, pass it as ``group``: duplicates are then
    already co-located and are counted without a shuffle. If the table was written to storage
    after that join, pass the column as ``stored_by`` instead.
    """
    if stored_by:
        return _key_size_histogram(
            nan_to_null(table), table.columns, stored_by
        ).selectExpr(
            "coalesce(sum(n_keys * rows_per_key), 0) AS n_rows",
            "coalesce(sum(n_keys * (rows_per_key - 1)), 0) AS n_duplicates",
            f"{weighted_count('rows_per_key > 1', 'n_keys')} AS n_repeated",
        )
    partition_key = {"_group": group_partition_expr(table, group)} if group else {}
    grouped = nan_to_null(table).groupBy(
        *aliased_exprs(**partition_key, **row_fingerprint(table.columns))
    )
    return grouped.agg(*aliased_exprs(_copies="count(*)")).selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        "coalesce(sum(_copies - 1), 0) AS n_duplicates",
        "count_if(_copies > 1) AS n_repeated",
    )


def count_missing_cells(table: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_columns`` and the total count of missing values, ``n_missing``."""
    n_columns = len(table.columns)
    count_exprs = ", ".join(f"count({quoted(name)})" for name in table.columns)
    return nan_to_null(table).selectExpr(
        "count(*) AS n_rows",
        f"{n_columns}L AS n_columns",
        f"aggregate(array({count_exprs}), {n_columns} * count(*), (rest, n) -> rest - n) AS n_missing",
    )


def missing_report(table: DataFrame) -> DataFrame:
    """Report ``n_missing``, ``missing_pct`` and rank (``place``) for columns with missing values."""
    counts = aggregate_per_column(
        nan_to_null(table),
        table.columns,
        lambda name: {
            "n_rows": "count(*)",
            "n_missing": f"count(*) - count({quoted(name)})",
        },
    )
    return counts.where("n_missing > 0").selectExpr(
        "column_name",
        "n_missing",
        "100D * n_missing / n_rows AS missing_pct",
        f"{row_number_expr('n_missing DESC, column_name')} AS place",
    )


def key_multiplicity(
    table: DataFrame,
    keys: Sequence[str],
    copies: str = "1L",
    *,
    stored_by: str | None = None,
) -> DataFrame:
    """Count the keys (``n_keys``) for each ``rows_per_key``, which is always 1 for a unique key.

    ``stored_by`` names a key column by which the stored table is mostly clustered.
    """
    if stored_by:
        return _key_size_histogram(
            drop_missing_rows(table, keys), keys, stored_by, copies
        )
    key_sizes = summarize(table, keys, rows_per_key=f"sum({copies})")
    return summarize(key_sizes, ["rows_per_key"], n_keys="count(*)")


def _key_size_histogram(
    table: DataFrame, keys: Sequence[str], group: str, copies: str = "1L"
) -> DataFrame:
    """Return ``n_keys`` for each ``rows_per_key``, comparing keys by fingerprint.

    Groups contained in one Arrow batch are counted locally. Only groups that span batches have
    their rows shuffled, in a second pass, so row order affects the cost but never the counts.
    """
    if group not in keys:
        raise ValueError(f"{group} is not part of the key")
    fingerprint = row_fingerprint(keys)
    rows = table.select(
        *aliased_exprs(
            group_no=group_partition_expr(table, group),
            **fingerprint,
            n=f"bigint({copies})",
        )
    )

    def count_keys_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        names = ["group_no", "rows_per_key", "n_keys"]
        for batch in batches:
            by_key = pa.table(batch).group_by(
                ["group_no", *fingerprint], use_threads=False
            )
            key_sizes = by_key.aggregate([("n", "sum")])
            by_size = key_sizes.group_by(["group_no", "n_sum"], use_threads=False)
            yield from pa.table(
                by_size.aggregate([([], "count_all")]).columns, names
            ).to_batches()
            group_ids = key_sizes["group_no"].unique()
            nulls = pa.nulls(len(group_ids), pa.int64())
            yield pa.record_batch([group_ids, nulls, nulls], names)

    schema = "group_no bigint, rows_per_key bigint, n_keys bigint"
    counts = written(rows.mapInArrow(count_keys_per_batch, schema))
    # Each row with a null rows_per_key marks one batch that contains the group.
    batches_per_group = summarize(
        counts.where("rows_per_key IS NULL"), ["group_no"], n="count(*)"
    )
    split_groups = written(batches_per_group.where("n > 1").drop("n"))
    single_batch_counts = counts.join(split_groups, "group_no", "left_anti").drop(
        "group_no"
    )
    split_key_sizes = summarize(
        rows.join(split_groups, "group_no", "left_semi"), list(fingerprint), n="sum(n)"
    )
    combined = single_batch_counts.union(split_key_sizes.selectExpr("n", "1L"))
    return summarize(combined, ["rows_per_key"], n_keys="sum(n_keys)")


def value_counts(
    table: DataFrame, columns: Sequence[str], value_type: str
) -> DataFrame:
    """Return the row count ``n`` per ``column_no`` and ``value``, with missing values as null.

    Counts are pre-aggregated map-side, so a skewed value adds few shuffle rows per task.
    """
    return _merge_partial_counts(
        _partial_value_counts(table, value=(value_type, columns))
    )


def _partial_value_counts(
    table: DataFrame, /, **fields: tuple[str, Sequence[str]]
) -> DataFrame:
    """Return the row count ``n`` per ``column_no`` and value for each chunk of a partition.

    Each field maps to a data type and its source columns, and is null for all other columns.
    Columns are numbered in that order. Chunks are bounded in size to avoid spilling, and their
    values are sorted so that they compress well in a shuffle.
    """
    column_specs = [
        (field, dtype, name)
        for field, (dtype, names) in fields.items()
        for name in names
    ]
    fields_ddl = ", ".join(f"{field} {dtype}" for field, (dtype, _) in fields.items())
    schema = StructType.fromDDL(f"n bigint, column_no int, {fields_ddl}")
    if not column_specs:
        return table.sparkSession.createDataFrame([], schema)
    arrow_schema = to_arrow_schema(schema)
    max_chunk_bytes = COUNTED_BYTES

    def count_values_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def merge_chunk(chunk: list[list[pa.StructArray]]) -> Iterator[pa.RecordBatch]:
            for column_no, batch_counts in enumerate(zip(*chunk)):
                rows = pa.Table.from_struct_array(pa.chunked_array(batch_counts))
                counts = rows.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                counts = counts.sort_by("values")
                columns = {
                    field.name: pa.nulls(len(counts), field.type)
                    for field in arrow_schema
                }
                columns[column_specs[column_no][0]] = counts["values"]
                columns |= {
                    "column_no": pa.repeat(column_no, len(counts)),
                    "n": counts["counts_sum"],
                }
                yield from pa.table(columns).cast(arrow_schema).to_batches()

        chunk, n_bytes = [], 0
        for batch in batches:
            chunk.append([column.value_counts() for column in batch.columns])
            n_bytes += sum(counts.nbytes for counts in chunk[-1])
            if n_bytes >= max_chunk_bytes:
                yield from merge_chunk(chunk)
                chunk, n_bytes = [], 0
        yield from merge_chunk(chunk)

    casts = (
        f"CAST({quoted(name)} AS {dtype}) AS _{i}"
        for i, (_, dtype, name) in enumerate(column_specs)
    )
    return nan_to_null(table.selectExpr(*casts)).mapInArrow(
        count_values_per_chunk, schema
    )


def _merge_partial_counts(counts: DataFrame) -> DataFrame:
    """Sum the partial counts, repartitioning first as they are already aggregated map-side."""
    keys = [name for name in counts.columns if name != "n"]
    return counts.repartition(*keys).groupBy(*keys).agg(*aliased_exprs(n="sum(n)"))


def column_profile(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Profile each column using exact counts.

    Returns ``column_name``, the 1-based ``ordinal``, ``data_type``, ``n_rows``, ``n_non_null``,
    ``n_distinct`` and, for string columns, the total length ``n_chars``.
    """
    return column_profiles({"": select_columns(table, columns or table.columns)}).drop(
        "table_name"
    )


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute :func:`column_profile` for several tables in one aggregation, by ``table_name``."""
    column_metadata, partial_counts = [], []
    for name, table in tables.items():
        # Source files can have arbitrary column names, so reference columns by ordinal.
        by_ordinal = {
            str(ordinal): column for ordinal, column in enumerate(table.dtypes, 1)
        }
        fixed_width_cols = [
            ordinal
            for ordinal, (_, dtype) in by_ordinal.items()
            if dtype in FIXED_WIDTH_TYPES
        ]
        text_cols = [
            ordinal for ordinal in by_ordinal if ordinal not in fixed_width_cols
        ]
        partial_counts.append(
            _typed_value_counts(
                table.toDF(*by_ordinal),
                fixed_width_cols,
                text_cols,
                len(column_metadata),
            )
        )
        column_metadata += [
            (name, ordinal, *by_ordinal[ordinal])
            for ordinal in text_cols + fixed_width_cols
        ]
    table_names, ordinals, columns, data_types = zip(*column_metadata)

    is_not_null = "number IS NOT NULL OR text IS NOT NULL"
    aggs = {
        "n_rows": "sum(n)",
        "n_non_null": f"sum(if({is_not_null}, n, 0))",
        "n_distinct": f"count_if({is_not_null})",
        "n_chars": "sum(n * length(text))",
    }
    counts = (
        _merge_partial_counts(union_tables(partial_counts))
        .groupBy("column_no")
        .agg(*aliased_exprs(**aggs))
    )
    return reindex_by_columns(counts, columns, **dict.fromkeys(aggs, 0)).selectExpr(
        f"{column_name_at(table_names)} AS table_name",
        "column_name",
        f"bigint({column_name_at(ordinals)}) AS ordinal",
        f"{column_name_at(data_types)} AS data_type",
        "n_rows",
        "n_non_null",
        "n_distinct",
        "if(data_type = 'string', n_chars, NULL) AS n_chars",
    )


def _typed_value_counts(
    table: DataFrame,
    fixed_width_cols: Sequence[str],
    text_cols: Sequence[str],
    column_offset: int,
) -> DataFrame:
    """Return partial value counts, with each value encoded as a 64-bit ``number`` or as ``text``.

    This avoids costly string casts for numbers, dates and timestamps. The hash is collision-free
    for 64-bit inputs.
    """
    cols_to_hash = [
        name
        for name, dtype in table.dtypes
        if name in fixed_width_cols and dtype != "bigint"
    ]
    hash_exprs = {
        name: f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in cols_to_hash
    }
    rows = derive(nan_to_null(table), **hash_exprs)
    counts = _partial_value_counts(
        rows, text=("string", text_cols), number=("bigint", fixed_width_cols)
    )
    return derive(counts, column_no=f"column_no + {column_offset}")


def find_identifier_candidates(
    table: DataFrame,
    min_distinct_pct: int,
    max_chunk_bytes: int = MAX_COMPARED_TEXT_BYTES,
) -> list[str]:
    """Return the string columns whose distinct count may reach ``min_distinct_pct``% of the rows.

    Distinct values are counted per chunk of each partition, so no string data is shuffled. The
    sum of those counts is an upper bound, so excluded columns are certain to be below the threshold.
    """
    columns = text_columns(table)
    if not columns:
        return []

    def count_distinct_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def count_distinct(chunk: list[list[pa.Array]], n_rows: int) -> pa.RecordBatch:
            counts = [len(pa.chunked_array(arrays).unique()) for arrays in zip(*chunk)]
            return pa.record_batch(
                {"name": columns, "n": counts, "n_rows": [n_rows] * len(counts)}
            )

        chunk, n_rows, n_bytes = [], 0, 0
        for batch in batches:
            chunk.append([column.unique().drop_null() for column in batch.columns])
            n_rows += batch.num_rows
            n_bytes += sum(values.nbytes for values in chunk[-1])
            if n_bytes >= max_chunk_bytes:
                yield count_distinct(chunk, n_rows)
                chunk, n_rows, n_bytes = [], 0, 0
        if chunk:
            yield count_distinct(chunk, n_rows)

    text_table = select_columns(table, columns).toDF(*map(str, range(len(columns))))
    counts = text_table.mapInArrow(
        count_distinct_per_chunk, "name string, n bigint, n_rows bigint"
    )
    bounds = summarize(
        counts, ["name"], falls_short=f"100 * sum(n) < {min_distinct_pct} * sum(n_rows)"
    )
    # Safe to collect: at most one row per column.
    excluded = {row.name for row in bounds.where("falls_short").collect()}
    return [name for name in columns if name not in excluded]


def categorical_cardinality(table: DataFrame) -> DataFrame:
    """Rank the string columns by cardinality and report the most frequent value of each.

    A ``distinct_ratio`` near 1 indicates an identifier, which a model would overfit to.
    """
    columns = text_columns(table)
    aggs = aliased_exprs(
        n_distinct="count(value)",
        distinct_ratio="count(value) / sum(n)",
        top_value="min(if(value IS NULL, NULL, struct(-n, value))).value",
        top_count="max(if(value IS NULL, 0, n))",
    )
    counts = value_counts(table, columns, "string").groupBy("column_no").agg(*aggs)
    report = reindex_by_columns(counts, columns, n_distinct=0, top_count=0).drop(
        "column_no"
    )
    return derive(report, place=row_number_expr("n_distinct DESC, column_name"))


def range_check(
    table: DataFrame,
    allowed_ranges: Mapping[str, tuple[float, float]],
    by: Sequence[str] = (),
    copies: str = "1L",
) -> DataFrame:
    """Report the min, max and below-range, above-range and null counts per column and group."""

    def build_aggs(name: str) -> dict[str, str]:
        column, (low, high) = quoted(name), allowed_ranges[name]
        return {
            "min_value": f"min({column})",
            "max_value": f"max({column})",
            "n_below": weighted_count(f"{column} < {low}", copies),
            "n_above": weighted_count(f"{column} > {high}", copies),
            "n_null": weighted_count(f"{column} IS NULL", copies),
        }

    report = aggregate_per_column(
        nan_to_null(table), list(allowed_ranges), build_aggs, by
    )
    return derive(report, ok="n_below = 0 AND n_above = 0")


def value_ranges(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``min_value`` and ``max_value`` of each column."""
    return aggregate_per_column(
        nan_to_null(table),
        columns,
        lambda name: {
            "min_value": f"min({quoted(name)})",
            "max_value": f"max({quoted(name)})",
        },
    )
