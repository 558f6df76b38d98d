"""Read and write CSV files with headers and RFC 4180 quoting using Spark's built-in CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gridlake.functions.cells import (
    MISSING_TOKENS,
    infer_column_type,
    infer_cell_type,
    token_to_null,
)
from gridlake.functions.expressions import quoted
from gridlake.operators.columns import derive, melt, nan_to_null, text_columns
from gridlake.sources.csv_faults import MalformedCsvError, find_malformed_files

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, a NUL next to a quote is lost.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# By default, Spark's writer trims whitespace and truncates timestamps to milliseconds.
LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# A multiline CSV file is read by a single task, so cap the file size.
ROWS_PER_FILE = 1_000_000

# Multiline files are not splittable anyway, so gzip does not reduce read parallelism.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

INFERRED_TYPES = ("bigint", "double", "boolean")


def write_csv(df: DataFrame, path: str, *, gzipped: bool = False) -> None:
    """Overwrite ``path`` with CSV files that include a header. Nulls become empty cells."""
    # Quote empty cells in single-column output; otherwise readers skip them as blank lines.
    null_opts = {"nullValue": '""', "emptyValue": '""'} if len(df.columns) == 1 else {}
    options = {
        **DIALECT,
        **LOSSLESS_WRITE_OPTIONS,
        **null_opts,
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.write.mode("overwrite").options(
        **options, **(GZIP_OPTIONS if gzipped else {})
    ).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output. Values round-trip, except that empty strings become null."""
    options = {**DIALECT, "mode": "FAILFAST", "multiLine": True, "lineSep": "\n"}
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    line_breaks_in_cells: bool = True,
    missing: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Read an arbitrary CSV file with a header, or a directory of files with the same header.

    Records are validated first: broken quoting or extra fields raise ``MalformedCsvError`` with
    the file name. Short records are padded with nulls, and ``missing`` tokens are read as null.
    Without a ``schema``, an extra pass infers each column as bigint, double, boolean or string;
    dates and lap times remain strings. With a ``schema``, a mismatched header or cell is an error.
    Disable ``line_breaks_in_cells`` to let Spark split large files across tasks.
    """
    reader = spark.read.options(
        **DIALECT, multiLine=line_breaks_in_cells, enforceSchema=False
    )
    if schema is not None:
        reader = reader.schema(
            StructType([StructField(c, StringType()) for c in schema.names])
        )
    raw_df = tokens_to_null(reader.csv(path), missing)
    if error := find_malformed_files(
        spark, path, len(raw_df.columns), line_breaks_in_cells
    ).first():
        raise MalformedCsvError(f"{error.reason} in {error.file}")
    types = (
        _infer_types(raw_df)
        if schema is None
        else [f.dataType.simpleString() for f in schema]
    )
    names = map(quoted, raw_df.columns)
    return raw_df.selectExpr(
        *[f"CAST({c} AS {dtype}) AS {c}" for c, dtype in zip(names, types)]
    )


def tokens_to_null(
    df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Replace NaN and missing-value tokens such as ``NA`` with null."""
    string_exprs = {
        name: token_to_null(quoted(name), tokens) for name in text_columns(df)
    }
    return derive(nan_to_null(df), **string_exprs)


def _infer_types(df: DataFrame) -> list[str]:
    """Infer each column's type from all its cells, collecting only the few distinct cell types."""
    cell_types = (
        melt(df, df.columns, "string")
        .filter("value IS NOT NULL")
        .selectExpr("column_no", infer_cell_type("value", INFERRED_TYPES))
        .distinct()
        .collect()
    )
    indices = range(len(df.columns))
    return [
        infer_column_type({dtype for index, dtype in cell_types if index == i})
        for i in indices
    ]
