"""Validate delivered CSV files against the declared schemas of their datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.cells import TYPE_PATTERNS, regex_full_match
from gridlake.functions.expressions import literal, literal_list
from gridlake.operators.columns import derive
from gridlake.plans.bronze import REJECTED_LINES
from gridlake.sources.catalog import DATASET_SCHEMAS, load_table
from gridlake.sources.csv_faults import parse_whole_files
from gridlake.sources.deliveries import (
    QUARANTINE_COLUMNS,
    validate_records,
    normalize_name_expr,
    to_typed_columns,
    with_header_line,
)
from gridlake.sources.layer import Layer
from gridlake.workspace import output_folder, written


def quarantine_rejects(validated_lines: DataFrame, quarantine: Layer) -> DataFrame:
    """Quarantine and return the invalid lines, with their raw text and rejection reason."""
    rejected_lines = validated_lines.filter("reason IS NOT NULL").select(
        *QUARANTINE_COLUMNS, "column_name", "cell"
    )
    return quarantine.save(REJECTED_LINES, rejected_lines)


def read_dataset(deliveries: DataFrame, dataset: str, quarantine: Layer) -> DataFrame:
    """Read one dataset with its declared schema, preceded by ``file_id`` and ``line_no``.

    Unknown columns are ignored and missing columns are null. Invalid lines go to ``quarantine``.
    """
    schema = DATASET_SCHEMAS[dataset]
    validated_lines = validate_records(deliveries, {dataset: schema})
    lines = written(derive(validated_lines, line="if(reason IS NULL, NULL, line)"))
    quarantine_rejects(lines, quarantine)
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    return to_typed_columns(
        lines.filter("reason IS NULL"), column_types, keep=("file_id", "line_no")
    )


def audit_headers(deliveries: DataFrame) -> DataFrame:
    """List each header field (``declared`` or ``unknown``) and missing column (``lacking``)."""
    when_clauses = " ".join(
        f"WHEN {literal(dataset)} THEN array({literal_list(schema.names)})"
        for dataset, schema in DATASET_SCHEMAS.items()
    )
    headers = derive(
        with_header_line(deliveries),
        written="if(header_line = '', array(), split(header_line, ','))",
        declared=f"CASE dataset {when_clauses} ELSE array() END",
    )
    present_expr = """transform(names, (name, at) -> struct(
        at + 1L AS ordinal, written[at] AS raw_name, name AS column_name,
        if(array_contains(declared, name), 'declared', 'unknown') AS status))"""
    missing_expr = """transform(array_except(declared, names), name -> struct(
        bigint(NULL) AS ordinal, string(NULL) AS raw_name, name AS column_name,
        'lacking' AS status))"""
    headers = derive(
        headers, names=f"transform(written, raw -> {normalize_name_expr('raw')})"
    )
    return headers.selectExpr(
        "file_id", "dataset", f"inline(concat({present_expr}, {missing_expr}))"
    )


def csv_results_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered race results, normalizing column names and order."""
    quarantine = Layer(spark, output_folder(spark, "quarantine"))
    return read_dataset(
        load_table(spark, data_dir, "raw_files"), "race_results", quarantine
    )


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the lines of all six datasets that fail schema validation."""
    deliveries = load_table(spark, data_dir, "raw_files")
    quarantine = Layer(spark, output_folder(spark, "quarantine"))
    return quarantine_rejects(
        validate_records(deliveries, DATASET_SCHEMAS), quarantine
    ).drop("line")


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each file's header and its dataset's declared columns."""
    return audit_headers(load_table(spark, data_dir, "raw_files"))


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered file in full or reject it with a reason, and report load counts."""
    columns_expr = "transform(header, (name, at) -> array_compact(transform(records, r -> get(r, at))))"
    is_numeric_cell = regex_full_match("cell", TYPE_PATTERNS["double"])
    is_numeric_column = f"size(cells) > 0 AND forall(cells, cell -> {is_numeric_cell})"
    parsed_files = parse_whole_files(load_table(spark, data_dir, "raw_files"))
    return derive(parsed_files, columns=columns_expr).selectExpr(
        *("file_id", "dataset", "status"),
        "bigint(array_size(records)) AS n_rows",
        "bigint(array_size(header)) AS n_columns",
        "aggregate(columns, 0L, (n, cells) -> n + size(records) - size(cells)) AS n_null_cells",
        f"bigint(array_size(filter(columns, cells -> {is_numeric_column}))) AS n_numeric_columns",
    )
