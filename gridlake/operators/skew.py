"""Hot key detection and partition sizing for skewed data.

These estimates only affect how rows are partitioned, never the query results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import IntegralType

from gridlake.functions.expressions import aliased_exprs, quoted, quoted_list
from gridlake.operators.columns import union_tables

# A key with more rows than this is split across tasks.
HOT_KEY_ROWS_SETTING = "spark.gridlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLE_ROWS_PER_HOT_KEY = 100

# Only the largest keys are tracked. Any other key accounts for less than 1/4096 of all rows.
MAX_HOT_KEYS = 4096

# Groups count as small if the row-weighted mean group size is at most this.
SMALL_GROUP_ROWS = 128

# Total rows, across all tables, that one task of a co-grouped join sorts in memory.
JOIN_TASK_ROWS_SETTING = "spark.gridlake.joinTaskRows"
DEFAULT_JOIN_TASK_ROWS = 1_000_000

# Target range of compressed bytes per task.
MIN_BYTES_PER_TASK = 128 << 10
MAX_BYTES_PER_TASK = 4 << 20

# Maximum number of copies of one row that a single task generates.
REPEATED_ROWS_PER_TASK = 100_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot in this session."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys and their estimated total row count."""

    hashes: tuple[int, ...] = ()
    n_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def test(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that is true when the ``keys`` columns hold a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return f"xxhash64({quoted_list(keys)}) IN ({hashes})" if hashes else "false"


def sample_for_hot_keys(table: DataFrame) -> tuple[DataFrame, float]:
    """Return a sample large enough to detect every hot key, along with its sampling fraction."""
    fraction = min(
        1.0, SAMPLE_ROWS_PER_HOT_KEY / get_hot_key_threshold(table.sparkSession)
    )
    return table.sample(fraction, seed=1), fraction


def find_hot_keys(table: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """Find the hot keys for each set of key columns, in a single scan of only those columns."""
    if not key_sets:
        return []
    sample, fraction = sample_for_hot_keys(table)
    hash_exprs = ", ".join(f"xxhash64({quoted_list(keys)})" for keys in key_sets)
    top_keys = (
        sample.selectExpr(f"posexplode(array({hash_exprs})) AS (key_set, key_hash)")
        .groupBy("key_set", "key_hash")
        .agg(*aliased_exprs(n_rows=f"bigint(count(*) / {fraction}D)"))
        .filter(f"n_rows > {get_hot_key_threshold(table.sparkSession)}")
        .orderBy(desc("n_rows"))
        .take(MAX_HOT_KEYS * len(key_sets))
    )
    keys_by_set = [
        [key for key in top_keys if key.key_set == i] for i in range(len(key_sets))
    ]
    return [
        HotKeys(tuple(k.key_hash for k in keys), sum(k.n_rows for k in keys))
        for keys in keys_by_set
    ]


def group_partition_expr(table: DataFrame, column: str) -> str:
    """Return a SQL expression for a non-null bigint partitioning key derived from ``column``."""
    is_integral = isinstance(table.schema[column].dataType, IntegralType)
    return (
        f"coalesce(bigint({quoted(column)}), 0)"
        if is_integral
        else f"xxhash64({quoted(column)})"
    )


def estimate_partitions_for_groups(*keyed_tables: tuple[DataFrame, str]) -> int | None:
    """Estimate the partitions needed to fit these tables in memory, each grouped by its key.

    Returns None if any table has a hot key or its groups are too large on average.
    """
    key_hashes = union_tables(
        table.selectExpr(
            f"{table_no} AS table_no", f"xxhash64({quoted(key)}) AS key_hash"
        )
        for table_no, (table, key) in enumerate(keyed_tables)
    )
    group_sizes = key_hashes.groupBy("table_no", "key_hash").agg(
        *aliased_exprs(n="double(count(*))")
    )
    spark = key_hashes.sparkSession
    is_large = f"max(n) > {get_hot_key_threshold(spark)} OR sum(n * n) / sum(n) > {SMALL_GROUP_ROWS}"
    table_stats = (
        group_sizes.groupBy("table_no")
        .agg(*aliased_exprs(is_large=is_large, n_rows="sum(n)"))
        .collect()
    )
    if any(stats.is_large for stats in table_stats):
        return None
    rows_per_task = int(
        spark.conf.get(JOIN_TASK_ROWS_SETTING, str(DEFAULT_JOIN_TASK_ROWS))
    )
    return max(1, math.ceil(sum(stats.n_rows for stats in table_stats) / rows_per_task))


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, without triggering a Spark job."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def estimate_partitions_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the partitions for ``n_bytes`` on disk: at least one per core, given enough data."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes // MIN_BYTES_PER_TASK
    )
    return max(1, parallelism, n_bytes // MAX_BYTES_PER_TASK)


def repartition_if_small(table: DataFrame, by: str) -> DataFrame:
    """Repartition a small table to increase parallelism before expensive per-row work.

    Larger tables already have enough input partitions and are returned unchanged.
    """
    spark = table.sparkSession
    n_partitions = estimate_partitions_for_bytes(spark, estimated_bytes(table))
    should_repartition = 1 < n_partitions <= spark.sparkContext.defaultParallelism
    return table.repartition(n_partitions, by) if should_repartition else table


def repeat_rows(table: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row ``count_expr`` times (a SQL expression), splitting large counts across tasks."""
    chunks = (
        table.filter(f"{count_expr} > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0L, {count_expr} - 1L, {REPEATED_ROWS_PER_TASK}L)) AS _done",
        )
        .repartition("_done", expr(f"xxhash64({quoted_list(table.columns)})"))
    )
    explode_expr = f"explode(sequence(1L, least({count_expr} - _done, {REPEATED_ROWS_PER_TASK}L))) AS _copy"
    return chunks.selectExpr("*", explode_expr).drop("_done", "_copy")
