"""Upserts and incremental refreshes of stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.operators.columns import derive, union_tables
from gridlake.operators.joins import build_range_filter, keyed_join
from gridlake.plans.master import MASTER, build_master, with_race_round
from gridlake.plans.racing import ENTRY_KEY, get_latest_entries, race_championships
from gridlake.plans.silver import clean_datasets
from gridlake.sources.catalog import DATASET_KEYS, load_datasets, load_table
from gridlake.sources.keyed_table import KeyedTable
from gridlake.workspace import output_folder, run_concurrently, written

OUTCOME_COLUMNS = ["position", "points", "finish_status"]

# Both columns are null for published results. Nulls sort first, so any amendment takes precedence.
AMENDMENT_ORDER = ["decided_at", "amendment_id"]
AMENDMENT_BATCHES = 3

PUBLISHED_DATASETS = ("race_results", "qualifying_results")
FIRST_BUILD_AT = "TIMESTAMP_NTZ '2024-07-01 00:00:00'"

# Number of race_id range partitions in the initial build. Later races add new partitions.
RACE_RANGES = 16


class AmendedResults:
    """A stored results table that applies amendments as upserts and soft deletes.

    Each entry tracks its latest amendment, and deleted entries are kept as tombstones.
    Merges are therefore idempotent, and amendments may arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, ENTRY_KEY)

    def start(self, race_results: DataFrame) -> None:
        """Initialize the table with the latest published results, unless already initialized."""
        if not self._table.version():
            defaults = {
                "decided_at": "CAST(NULL AS timestamp_ntz)",
                "amendment_id": "bigint(NULL)",
            }
            self._table.replace(
                derive(get_latest_entries(race_results), **defaults, removed="false")
            )

    def merge(self, amendments: DataFrame) -> None:
        """Merge one batch of amendments atomically.

        An amendment updates only the outcome. The entry's other columns are preserved, even after
        a delete, and are null for an entry that was never published.
        """
        columns = self._table.read().columns
        changes = amendments.filter("change_kind IN ('set', 'remove')").selectExpr(
            *ENTRY_KEY,
            *OUTCOME_COLUMNS,
            *AMENDMENT_ORDER,
            "change_kind = 'remove' AS removed",
        )
        exprs = [
            quoted(c) if c in changes.columns else f"replaced.{quoted(c)}"
            for c in columns
        ]
        self._table.replace(
            self._table.newer_rows(changes, AMENDMENT_ORDER).selectExpr(*exprs)
        )

    def read(self) -> DataFrame:
        """Return each active entry's current result and the ``amendment_id`` that set it, if any."""
        return self._table.read().filter("NOT removed").drop("decided_at", "removed")


def batches_by_arrival(amendments: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split amendments into roughly equal-sized batches, ordered by ``received_at``."""
    arrival = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', received_at)"
    probs = [i / n_batches for i in range(1, n_batches)]
    bounds = amendments.selectExpr(f"{arrival} AS arrival").approxQuantile(
        "arrival", probs, 0.01
    )
    batch_index = " + ".join(["0", *(f"int({arrival} > {bound}D)" for bound in bounds)])
    return [amendments.filter(f"{batch_index} = {i}") for i in range(n_batches)]


def refresh_races(
    master: KeyedTable, silver: Mapping[str, DataFrame], races: DataFrame
) -> None:
    """Rebuild and overwrite only the master rows for the given ``race_id`` values.

    The inputs are append-only, so a refresh never removes all of a race's master rows. Each
    input is scanned once, pruned to the key ranges that cover these races.
    """
    range_filter, races = build_range_filter(races, "race_id"), with_race_round(races)
    join_keys = {
        name: keys[0] for name, keys in DATASET_KEYS.items() if keys[0] in races.columns
    }

    def filter_to_races(name: str) -> DataFrame:
        key = join_keys[name]
        return written(
            keyed_join(
                silver[name].filter(range_filter(key)), races, [key], "left_semi"
            )
        )

    inputs = dict(
        zip(join_keys, run_concurrently(master.spark, filter_to_races, join_keys))
    )
    master.replace(build_master({**silver, **inputs}))


def result_amendments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert amendments into the stored results in batches, then replay the first batch."""
    results = AmendedResults(spark, output_folder(spark, "amended-results"))
    results.start(load_table(spark, data_dir, "race_results"))
    amendments = load_table(spark, data_dir, "result_amendments")
    batches = batches_by_arrival(amendments, AMENDMENT_BATCHES)
    for batch in [*batches, batches[0]]:
        results.merge(batch)
    return results.read().select(*ENTRY_KEY, *OUTCOME_COLUMNS, "amendment_id")


def amended_championship_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver and team standings per championship, before and after all amendments."""
    published = load_table(spark, data_dir, "race_results")
    results = AmendedResults(spark, output_folder(spark, "amended-results"))
    results.start(published)
    results.merge(load_table(spark, data_dir, "result_amendments"))
    championship_lookup = race_championships(published).toDF("race_id", "usual")
    amended = derive(
        keyed_join(results.read(), championship_lookup, ["race_id"]),
        championship_id="coalesce(championship_id, usual)",
    )
    entries = union_tables(
        df.selectExpr(
            *("championship_id", "points", "position", f"'{snapshot}' AS side"),
            "stack(2, 'driver', driver_name, 'team', team) AS (kind, name)",
        )
        for snapshot, df in {
            "before": get_latest_entries(published),
            "after": amended,
        }.items()
    )
    aggs = {}
    columns = ["championship_id", "kind", "name"]
    for snapshot in ("before", "after"):
        points = f"points_{snapshot}"
        wins = f"wins_{snapshot}"
        aggs[points] = f"sum(coalesce(points, 0)) FILTER (WHERE side = '{snapshot}')"
        aggs[wins] = f"sum(int(position <=> 1)) FILTER (WHERE side = '{snapshot}')"
        order_by = f"ORDER BY {points} DESC, {wins} DESC"
        rank = f"rank() OVER (PARTITION BY championship_id, kind {order_by})"
        columns += [
            points,
            wins,
            f"if({points} IS NULL, NULL, bigint({rank})) AS place_{snapshot}",
        ]
    standings = (
        entries.filter("name IS NOT NULL")
        .groupBy(*columns[:3])
        .agg(*aliased_exprs(**aggs))
    )
    return standings.selectExpr(*columns)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold as of mid-2024, refresh races with newer rows, and return per-race totals."""
    silver = clean_datasets(load_datasets(spark, data_dir))
    min_id, max_id = (
        silver["race_results"].selectExpr("min(race_id)", "max(race_id)").first()
    )
    key_span = None if min_id is None else (max_id - min_id) // RACE_RANGES + 1
    folder = output_folder(spark, MASTER)
    master = KeyedTable(
        spark, folder, ["race_id"], key_span=key_span, gather_parts=False
    )
    is_initial = f"published_at < {FIRST_BUILD_AT}"
    initial_inputs = {
        name: silver[name].filter(is_initial) for name in PUBLISHED_DATASETS
    }
    master.replace(build_master(silver | initial_inputs))
    counts_before = (
        master.read().groupBy("race_id").agg(*aliased_exprs(rows_before="count(*)"))
    )

    updates = (
        silver[n].filter(f"NOT {is_initial}").select("race_id")
        for n in PUBLISHED_DATASETS
    )
    changed_races = written(union_tables(updates).distinct())
    refresh_races(master, silver, changed_races)

    aggs = {
        "n_rows": "count(*)",
        "n_qualified": "count(qualifying_position)",
        "n_podiums": "sum(is_podium)",
        "sum_points": "coalesce(sum(points), 0)",
    }
    return (
        master.read()
        .groupBy("race_id")
        .agg(*aliased_exprs(**aggs))
        .join(counts_before, "race_id", "left")
        .join(derive(changed_races, touched="true"), "race_id", "left")
        .fillna({"touched": False, "rows_before": 0})
        .select("race_id", "touched", "rows_before", *aggs)
    )
