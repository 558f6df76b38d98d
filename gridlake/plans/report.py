"""Report on a stored master table: data quality checks, leaderboards and feature rankings."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import literal, literal_list
from gridlake.operators.columns import union_tables
from gridlake.operators.correlation import correlation_matrix, target_correlation
from gridlake.operators.distributions import describe
from gridlake.operators.information import mutual_information
from gridlake.operators.profile import column_profile, duplicate_rows, key_multiplicity
from gridlake.operators.summaries import class_shares
from gridlake.plans.master import (
    JOIN_KEY,
    LABEL,
    MASTER,
    PLACES_GAINED,
    load_master,
    with_places_gained,
)
from gridlake.plans.racing import ENTRY_KEY
from gridlake.plans.summaries import (
    circuits_by_overtakes,
    drivers_by_finish,
    teams_by_points,
)
from gridlake.sources.layer import Layer
from gridlake.workspace import output_folder, run_concurrently

POSITIONS = ("position", "qualifying_position")

# Maps each report table name to the function that builds it from the master table.
REPORT_TABLES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "mutual_information": lambda master: mutual_information(
        with_places_gained(master), LABEL
    ),
    "statistics": lambda master: describe(
        with_places_gained(master), [*POSITIONS, "points", PLACES_GAINED]
    ),
    "columns": column_profile,
    "correlation_matrix": lambda master: correlation_matrix(with_places_gained(master)),
    "duplicates": lambda master: duplicate_rows(master, stored_by=JOIN_KEY),
    "key_multiplicity": lambda master: key_multiplicity(
        master, ENTRY_KEY, stored_by=JOIN_KEY
    ),
    "class_balance": lambda master: class_shares(master, LABEL),
    "driver_summary": drivers_by_finish,
    "team_summary": teams_by_points,
    "circuit_summary": circuits_by_overtakes,
}


def store_report(gold: Layer, report: Layer) -> dict[str, DataFrame]:
    """Profile the gold master table, write the tables to ``report`` and return them by name."""
    master = gold.load(MASTER)

    def write_table(name: str) -> DataFrame:
        return report.save(name, REPORT_TABLES[name](master))

    return dict(
        zip(REPORT_TABLES, run_concurrently(gold.spark, write_table, REPORT_TABLES))
    )


def overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Combine report metrics in long format: ``section``, ``item``, ``metric``, ``value``."""
    columns = tables["columns"]
    statistics = tables["statistics"]
    master_item = literal(MASTER)
    return union_tables(
        [
            _build_section(
                "shape",
                tables["duplicates"],
                master_item,
                rows="n_rows",
                duplicates="n_duplicates",
            ),
            _build_section(
                "shape", columns.groupBy().count(), master_item, columns="count"
            ),
            _build_section(
                "missing",
                columns.filter("n_non_null < n_rows"),
                percent="100D * (n_rows - n_non_null) / n_rows",
            ),
            _build_section(
                "keys",
                _filter_by_column_names(columns, *ENTRY_KEY),
                distinct="n_distinct",
            ),
            _build_section(
                "multiplicity",
                tables["key_multiplicity"],
                "rows_per_key",
                pairs="n_keys",
            ),
            _build_section(
                "range",
                _filter_by_column_names(statistics, *POSITIONS),
                min="min_value",
                max="max_value",
            ),
            _build_section(
                "describe",
                _filter_by_column_names(statistics, "points"),
                count="n_values",
                min="min_value",
                max="max_value",
                **{name: name for name in ("mean", "std", "p25", "p50", "p75")},
            ),
            _build_section(
                "cardinality",
                columns.filter("data_type = 'string'"),
                distinct="n_distinct",
            ),
            _build_section(
                "target",
                tables["class_balance"],
                LABEL,
                count="n_rows",
                percent="percent",
            ),
            _build_section(
                "correlation",
                target_correlation(tables["correlation_matrix"], [LABEL]),
                pearson="corr",
            ),
        ]
    )


def _filter_by_column_names(report: DataFrame, *columns: str) -> DataFrame:
    return report.filter(f"column_name IN ({literal_list(columns)})")


def _build_section(
    name: str, table: DataFrame, item_expr: str = "column_name", /, **metrics: str
) -> DataFrame:
    """Unpivot to one row per input row and metric. The item and metrics are SQL expressions."""
    stack_args = ", ".join(
        f"{literal(metric)}, double({expr})" for metric, expr in metrics.items()
    )
    return table.selectExpr(
        f"{literal(name)} AS section",
        f"string({item_expr}) AS item",
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
    )


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report and return its overview, first writing the master table if absent."""
    gold = Layer(spark, data_dir, foreign=True)
    report = Layer(spark, output_folder(spark))
    if not gold.has(MASTER):
        gold = Layer(spark, f"{report.folder}/gold")
        gold.save(MASTER, load_master(spark, data_dir))
    return overview(store_report(gold, report))
