"""Row count, fan-out and coverage checks for the master joins, computed from per-key counts.

No job here runs the full joins, so each stays cheap even where the row count would explode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import literal, aliased_exprs
from gridlake.operators.joins import (
    resolve_output_names,
    count_rows_by_join_key,
    left_join_all,
)
from gridlake.operators.profile import union_reports
from gridlake.plans.master import MASTER, master_lookups, find_duplicate_keys
from gridlake.sources.catalog import load_datasets


def join_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row and column counts after each step of the master build."""
    datasets = load_datasets(spark, data_dir)
    results = datasets["race_results"]
    lookups = master_lookups(datasets)
    _, *columns_per_lookup = resolve_output_names(results, list(lookups.values()))

    # A left join changes the row count only when a duplicate key fans out its matching results.
    column_count = len(results.columns)
    fanout_expr = "1"
    steps = [("race_results", "count(*)", column_count)]
    for name, added_columns in zip(lookups, columns_per_lookup):
        fanout_expr += f" * coalesce({name}, 1)"
        column_count += len(added_columns)
        steps.append((name, f"sum({fanout_expr})", column_count))
    steps.append(
        (MASTER, f"sum(if(position IS NULL, 0, {fanout_expr}))", column_count + 1)
    )

    step_structs = ", ".join(
        f"struct({literal(name)} AS step, coalesce({n_rows}, 0) AS n_rows, {n_columns}L AS n_columns)"
        for name, n_rows, n_columns in steps
    )
    return (
        left_join_all(results, find_duplicate_keys(lookups))
        .selectExpr(f"array({step_structs}) AS steps")
        .selectExpr("steps.n_rows AS counts", "posexplode(steps) AS (no, after)")
        .selectExpr(
            "bigint(no) AS step_no",
            "after.*",
            "after.n_rows - counts[greatest(no - 1, 0)] AS row_change",
            "after.n_rows = counts[0] AS ok",
        )
    )


def join_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate join keys that cause fan-out, and how many extra rows each adds."""
    reports = {}
    for name, key_counts in _join_key_counts(load_datasets(spark, data_dir)).items():
        *race_columns, name_column = key_counts.drop("n_left", "n_right").columns
        if name != "circuits_metadata":
            reports[name] = key_counts.filter("n_right > 1 AND n_left > 0").selectExpr(
                f"bigint({race_columns[0] if race_columns else 'NULL'}) AS race_id",
                f"{name_column} AS key_name",
                "n_right AS n_matches",
                "n_left AS n_results",
                "n_left * (n_right - 1) AS extra_rows",
            )
    return union_reports(reports)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many results each lookup table matches, and how many of its rows are unused."""
    metrics = aliased_exprs(
        n_matched="coalesce(sum(n_left) FILTER (WHERE n_right > 0), 0)",
        n_unmatched="coalesce(sum(n_left) FILTER (WHERE n_right = 0), 0)",
        n_unmatched_keys="count_if(n_right = 0)",
        n_unused="coalesce(sum(n_right) FILTER (WHERE n_left = 0), 0)",
        matched_pct="try_divide(100D * sum(if(n_right > 0, n_left, 0)), sum(n_left))",
    )
    counts_by_table = _join_key_counts(load_datasets(spark, data_dir))
    return union_reports(
        {name: counts.agg(*metrics) for name, counts in counts_by_table.items()}
    )


def _join_key_counts(datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        name: count_rows_by_join_key(datasets["race_results"], lookup.table, lookup.on)
        for name, lookup in master_lookups(datasets).items()
    }
