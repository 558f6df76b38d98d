"""Circuit statistics and the effect of grid position on race results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs
from gridlake.functions.lap_times import parse_lap_time_millis
from gridlake.functions.statistics import pearson
from gridlake.operators.columns import derive
from gridlake.operators.sequences import Sequences
from gridlake.operators.summaries import summarize
from gridlake.plans.racing import (
    get_latest_entries,
    in_range,
    load_results_with_qualifying,
)
from gridlake.sources.catalog import load_table

POSITIONS_IN_RANGE = f"{in_range('position')} AND {in_range('qualifying_position')}"


def qualifying_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of finishing positions for each qualifying position."""
    valid_results = load_results_with_qualifying(spark, data_dir).filter(
        POSITIONS_IN_RANGE
    )
    counts = summarize(
        valid_results, ["qualifying_position", "position"], n_results="count(*)"
    )
    partition_clause = "PARTITION BY qualifying_position"
    total_expr = f"sum(n_results) OVER ({partition_clause})"
    return derive(
        counts,
        share=f"n_results / {total_expr}",
        share_or_better=f"sum(n_results) OVER ({partition_clause} ORDER BY position) / {total_expr}",
    )


def circuit_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overtaking difficulty per circuit by comparing grid and finishing positions."""
    results = derive(
        load_results_with_qualifying(spark, data_dir),
        grid=f"if({POSITIONS_IN_RANGE}, qualifying_position, NULL)",
    )
    metrics = {
        "n_races": "count(DISTINCT race_id)",
        "n_pairs": "count(grid)",
        "avg_swing": "avg(abs(grid - position))",
        "grid_finish_corr": pearson("grid", "position"),
        "pole_win_rate": "avg(if(grid = 1, int(position = 1), NULL))",
    }
    circuit_types = load_table(spark, data_dir, "circuits_metadata").selectExpr(
        "circuit_name AS circuit", "circuit_type"
    )
    circuit_stats = summarize(results, ["circuit"], **metrics).join(
        circuit_types, "circuit", "left"
    )
    return circuit_stats.select("circuit", "circuit_type", *metrics)


def lap_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every race whose best lap broke the circuit's lap record."""
    race_results = load_table(spark, data_dir, "race_results")
    laps = get_latest_entries(race_results).withColumn(
        "lap_ms", parse_lap_time_millis("fastest_lap_time")
    )
    best_laps = summarize(
        laps.filter("lap_ms IS NOT NULL"),
        ["circuit", "race_id"],
        driver_name="min(struct(lap_ms, driver_name)).driver_name",
        lap_ms="min(lap_ms)",
    )
    lap_history = Sequences.of(race_results, ["circuit"], "race_id").running(
        best_laps, {"earlier_ms": ("min", "lap_ms")}, include_current=False
    )
    metadata_lap_records = load_table(spark, data_dir, "circuits_metadata").select(
        *aliased_exprs(
            circuit="circuit_name", listed_ms=parse_lap_time_millis("lap_record")
        )
    )
    return (
        lap_history.join(metadata_lap_records, "circuit", "left")
        .selectExpr(*best_laps.columns, "least(earlier_ms, listed_ms) AS previous_ms")
        .filter("previous_ms IS NULL OR lap_ms < previous_ms")
    )
