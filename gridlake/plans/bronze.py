"""Bronze layer: union delivered CSV files into one typed table per dataset."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from gridlake.functions.cells import infer_column_type, infer_cell_type
from gridlake.functions.expressions import aliased_exprs
from gridlake.operators.columns import derive
from gridlake.operators.profile import column_profiles
from gridlake.sources.catalog import DATASET_SCHEMAS, load_table
from gridlake.sources.deliveries import (
    QUARANTINE_COLUMNS,
    header_indices_expr,
    records,
    to_typed_columns,
)
from gridlake.sources.layer import Layer
from gridlake.workspace import (
    discarding_scratch,
    output_folder,
    scratch_folder,
    written,
)

REJECTED_LINES = "rejected_lines"

DESCRIPTION_SCHEMA = """dataset string, column_name string, data_type string,
    n_rows bigint, n_non_null bigint, n_distinct bigint"""


def union_deliveries(deliveries: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return one table per dataset, with its files' schemas merged, and the rejected lines.

    A column is bigint or double if all of its values across the dataset are, otherwise string.
    The files are parsed once, into a staging table partitioned by dataset. Each line references
    its header by a hash (``layout``), so column names are resolved once per distinct header.
    """
    spark = deliveries.sparkSession
    parsed = derive(
        records(deliveries, header_lines=True),
        line="if(reason IS NULL, NULL, line)",
        header="if(line_no = 1, header, NULL)",
        layout="xxhash64(dataset, header)",
        folder="xxhash64(dataset)",
    )
    staging_path = scratch_folder(spark, "parsed-deliveries")
    parsed.write.partitionBy("folder").parquet(staging_path)
    lines = spark.read.schema(parsed.schema).parquet(staging_path)

    headers = written(
        lines.filter("line_no = 1").select("dataset", "layout", "header").distinct()
    )
    valid_lines = lines.filter("line_no > 1 AND reason IS NULL")
    tables = {}
    for dataset, column_types in _infer_types(headers, valid_lines).items():
        dataset_lines = valid_lines.filter(col("folder") == xxhash64(lit(dataset)))
        layouts = headers.filter(col("dataset") == dataset)
        header_indices = layouts.select(
            "layout", *aliased_exprs(places=header_indices_expr(column_types))
        )
        tables[dataset] = to_typed_columns(
            dataset_lines.join(header_indices, "layout"), column_types
        )
    return tables, lines.filter("line_no > 1 AND reason IS NOT NULL").select(
        *QUARANTINE_COLUMNS
    )


def _infer_types(
    headers: DataFrame, valid_lines: DataFrame
) -> dict[str, dict[str, str]]:
    """Infer column types per dataset, ordering declared columns first and the rest by name."""
    cell_types = (
        valid_lines.selectExpr("layout", "posexplode(cells) AS (place, cell)")
        .select(
            "layout",
            "place",
            *aliased_exprs(kind=infer_cell_type("cell", ("bigint", "double"))),
        )
        .distinct()
    )
    # As in the stored table, a duplicate header name resolves to its first occurrence.
    header_columns = headers.selectExpr(
        "*", "explode(array_distinct(header)) AS name"
    ).selectExpr(
        "dataset", "layout", "name", "int(array_position(header, name)) - 1 AS place"
    )
    # Collects only one row per output column.
    column_rows = (
        header_columns.join(cell_types, ["layout", "place"], "left")
        .groupBy("dataset", "name")
        .agg(*aliased_exprs(kinds="collect_set(kind)"))
        .collect()
    )

    def sort_key(dataset: str, name: str) -> tuple[str, int, str]:
        declared = DATASET_SCHEMAS[dataset].names if dataset in DATASET_SCHEMAS else []
        return (
            dataset,
            declared.index(name) if name in declared else len(declared),
            name,
        )

    types_by_dataset = defaultdict(dict)
    for dataset, name, cell_types in sorted(
        column_rows, key=lambda row: sort_key(row.dataset, row.name)
    ):
        types_by_dataset[dataset][name] = infer_column_type(set(cell_types))
    return types_by_dataset


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files into bronze and profile every stored column."""
    bronze_path = output_folder(spark)
    with discarding_scratch(spark):
        tables, rejected_lines = union_deliveries(
            load_table(spark, data_dir, "raw_files")
        )
        Layer(spark, f"{bronze_path}/quarantine").save(REJECTED_LINES, rejected_lines)
        bronze_tables = Layer(spark, bronze_path).save_all(tables)
    if not bronze_tables:
        return spark.createDataFrame([], DESCRIPTION_SCHEMA)
    return column_profiles(bronze_tables).selectExpr(
        "table_name AS dataset",
        "column_name",
        "data_type",
        "n_rows",
        "n_non_null",
        "n_distinct",
    )
