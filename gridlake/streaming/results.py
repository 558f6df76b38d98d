"""Incremental tables over the results stream that handle duplicates, corrections and late data.

All state lives in the stored tables, so none accumulates in Spark. Each batch reads only the
partitions containing its keys and writes only the keys it changes. Tables may be preloaded or
modified between batches, and a stream may restart from a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridlake.functions.expressions import aliased_exprs
from gridlake.operators.columns import derive
from gridlake.operators.versions import latest_per_key
from gridlake.plans.features import FORM_RACES
from gridlake.plans.racing import ENTRY_KEY, ON_PODIUM
from gridlake.sources.catalog import load_table
from gridlake.sources.keyed_table import Batch, KeyedTable
from gridlake.streaming.replay import replay
from gridlake.workspace import output_folder

VERSION_ORDER = ["published_at"]


def upsert_current_results(
    results_df: DataFrame, current_table: KeyedTable
) -> DataStreamWriter:
    """Upsert the latest version of each entry into ``current_table``, keyed by race and driver."""
    versions_df = _select_versions(
        results_df, "team", "position", "points", "finish_status"
    )
    return versions_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: current_table.upsert(
            batch_df, VERSION_ORDER, Batch.of_stream(batch_df, batch_id)
        )
    )


def maintain_driver_totals(
    results_df: DataFrame, entries_table: KeyedTable, totals_table: KeyedTable
) -> DataStreamWriter:
    """Maintain running totals per driver in ``totals_table``, for :func:`driver_averages`.

    ``entries_table``, keyed by race and driver, holds the latest version of each entry. Its commits
    from any writer are applied to the totals incrementally: a correction subtracts the old row and
    adds the new one, so a driver's full history is never re-aggregated.
    """
    delta_exprs = {
        "races": "sign",
        "positions": "sign * position",
        "podiums": f"if({ON_PODIUM}, sign, 0)",
        "n_points": "if(points IS NULL, 0, sign)",
        "points": "sign * coalesce(points, 0)",
    }
    sum_exprs = aliased_exprs(**{name: f"sum({name})" for name in delta_exprs})

    def apply_deltas(version: int) -> None:
        new_df = entries_table.written_by(version)
        signed_df = derive(new_df, sign="1L").union(
            derive(entries_table.lookup(new_df, version - 1), sign="-1L")
        )
        deltas_df = signed_df.filter("position IS NOT NULL").select(
            "driver_name", *aliased_exprs(**delta_exprs)
        )
        updated_df = (
            deltas_df.unionByName(totals_table.lookup(deltas_df))
            .groupBy("driver_name")
            .agg(*sum_exprs)
        )
        totals_table.replace(updated_df, Batch("counted", version))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_table.upsert(
            batch_df, VERSION_ORDER, Batch.of_stream(batch_df, batch_id)
        )
        for version in range(
            dict(totals_table.last_batches()).get("counted", 0), entries_table.version()
        ):
            apply_deltas(version + 1)

    return _select_versions(results_df, "position", "points").writeStream.foreachBatch(
        process_batch
    )


def driver_averages(totals_df: DataFrame) -> DataFrame:
    """Compute averages for each driver with at least one classified result."""
    return totals_df.filter("races > 0").selectExpr(
        "driver_name",
        "races",
        "positions / races AS avg_finish",
        "podiums / races AS podium_rate",
        "try_divide(points, n_points) AS avg_points",
    )


def maintain_last_races(
    results_df: DataFrame, last_races_table: KeyedTable
) -> DataStreamWriter:
    """Maintain each driver's five latest races in ``last_races_table``, keyed by driver.

    Entries are never retracted, so any that fall outside the latest five can be discarded.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = latest_per_key(
            batch_df.unionByName(last_races_table.lookup(batch_df)),
            ENTRY_KEY,
            VERSION_ORDER,
        )
        # Spark applies the window group limit before the shuffle, so skew by driver is harmless.
        recency_expr = (
            "row_number() OVER (PARTITION BY driver_name ORDER BY race_id DESC)"
        )
        latest_df = derive(entries_df, recency=recency_expr).filter(
            f"recency <= {FORM_RACES}"
        )
        last_races_table.replace(
            latest_df.drop("recency"), Batch.of_stream(batch_df, batch_id)
        )

    return _select_versions(results_df, "position", "points").writeStream.foreachBatch(
        process_batch
    )


def driver_form(last_races_df: DataFrame) -> DataFrame:
    """Compute each driver's averages over the stored recent races."""
    return last_races_df.groupBy("driver_name").agg(
        *aliased_exprs(
            n_races="count(*)",
            first_race_id="min(race_id)",
            last_race_id="max(race_id)",
            form_finish="avg(position)",
            form_points="avg(points)",
        )
    )


def _select_versions(results_df: DataFrame, *columns: str) -> DataFrame:
    return results_df.filter("driver_name IS NOT NULL").select(
        *ENTRY_KEY, *columns, *VERSION_ORDER
    )


def stream_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the results into a table of current results and return it."""
    current_table = KeyedTable(
        spark, output_folder(spark, "current-results"), ENTRY_KEY
    )
    race_results_df = load_table(spark, data_dir, "race_results")
    replay(
        lambda results_df: upsert_current_results(results_df, current_table),
        race_results_df,
    )
    return current_table.read()


def stream_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the results into per-driver totals and return each driver's averages."""
    output_dir = output_folder(spark, "driver-summary")
    entries_table = KeyedTable(spark, f"{output_dir}/counted", ENTRY_KEY)
    totals_table = KeyedTable(spark, f"{output_dir}/totals", ["driver_name"])
    race_results_df = load_table(spark, data_dir, "race_results")
    replay(
        lambda results_df: maintain_driver_totals(
            results_df, entries_table, totals_table
        ),
        race_results_df,
    )
    return driver_averages(totals_table.read())


def stream_driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the results into a table of each driver's last five races and return form metrics."""
    last_races_table = KeyedTable(
        spark, output_folder(spark, "last-races"), ["driver_name"]
    )
    race_results_df = load_table(spark, data_dir, "race_results")
    replay(
        lambda results_df: maintain_last_races(results_df, last_races_table),
        race_results_df,
    )
    return driver_form(last_races_table.read())
