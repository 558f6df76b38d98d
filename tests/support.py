"""Helpers for building small test tables and comparing results against DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gridlake.operators.skew import HOT_KEY_ROWS_SETTING
from gridlake.sources.catalog import SCHEMAS

# Force the large-data code paths (shuffle joins and hot key splitting) on small tables.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every racing table to ``folder`` as Parquet, filling omitted columns with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the racing tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the table's rows as tuples, sorted deterministically by value."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    if not any(pa.types.is_nested(field.type) for field in sort_fields):
        arrow_table = arrow_table.sort_by(
            [(field.name, "ascending") for field in sort_fields]
        )
        return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=repr
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles must agree to 1e-9."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def inject_failure(df: DataFrame, condition: str) -> DataFrame:
    """Add a filter that fails any task processing a row that matches ``condition``."""
    return df.where(
        f"if({condition}, raise_error('a failure made up for the test'), true)"
    )


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def only_scalable_plans() -> Iterator[None]:
    """Fail actions and writes whose plan contains a cross join or a row-at-a-time Python UDF.

    A job's result only exposes the plan after its last write, so each action is checked as it runs.
    """

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            plan = physical_plan(df)
            violations = [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ]
            assert not violations, f"{violations} in\n{plan}"
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(
                ClassicDataFrame, name, with_plan_check(getattr(ClassicDataFrame, name))
            )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_plan_check(ClassicDataFrame.write.fget)),
        )
        yield


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS part").toArrow()["part"]
    return max(Counter(partition_ids.to_pylist()).values()) / len(partition_ids)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
