"""Backfilling a streaming job from stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridlake.operators.columns import derive
from gridlake.operators.skew import estimated_bytes, estimate_partitions_for_bytes
from gridlake.session import ROCKSDB_STATE_SETTINGS, temporary_settings
from gridlake.sources import files
from gridlake.workspace import run_concurrently, scratch_folder

MAX_FILES_PER_BATCH = 2_000

# A query copies the session config on start, so overrides apply only while this lock is held.
_START_LOCK = threading.Lock()


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` and its subfolders as a stream."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay(
    job: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    deliveries_per_run: Sequence[int] = (2, 1),
) -> None:
    """Replay all rows of ``tables`` through ``job``, which takes one stream per table.

    The job runs once per entry of ``deliveries_per_run``. Each run processes at least one batch per
    delivery and stops, and the next resumes from the checkpoint. Rows are assigned to deliveries
    pseudo-randomly, so duplicates and corrections arrive in different batches and out of order.
    """
    spark = tables[0].sparkSession
    checkpoint_dir = scratch_folder(spark, "replay-progress")
    backlogs = run_concurrently(
        spark, lambda df: _Backlog(df, sum(deliveries_per_run)), tables
    )
    for n_deliveries in deliveries_per_run:
        writer = job(*[backlog.release(n_deliveries) for backlog in backlogs])
        with _START_LOCK, temporary_settings(spark, _state_settings(tables)):
            query = (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()


def _state_settings(tables: Sequence[DataFrame]) -> dict[str, str]:
    """Return state store settings: RocksDB unless overridden, with partitions capped by data size.

    Adaptive query execution cannot coalesce state partitions, and each costs a commit per batch.
    """
    spark = tables[0].sparkSession
    estimated_partitions = estimate_partitions_for_bytes(
        spark, sum(map(estimated_bytes, tables))
    )
    n_partitions = min(
        estimated_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    store_settings = {
        name: spark.conf.get(name, default)
        for name, default in ROCKSDB_STATE_SETTINGS.items()
    }
    return {**store_settings, "spark.sql.shuffle.partitions": str(n_partitions)}


class _Backlog:
    """Splits a table into file deliveries, staged until they are moved to a landing folder."""

    def __init__(self, df: DataFrame, n_deliveries: int) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        folder = scratch_folder(self._spark, "replay")
        staging_dir = f"{folder}/waiting"
        self._landing = f"{folder}/landing"
        assigned_df = derive(
            df, delivery=f"pmod(hash(monotonically_increasing_id()), {n_deliveries})"
        )
        assigned_df.write.partitionBy("delivery").parquet(staging_dir)
        partition_names = [
            name for name in files.list_names(self._spark, staging_dir) if "=" in name
        ]
        # For empty input, write an empty file to trigger a batch so the job creates its tables.
        if not partition_names:
            df.write.parquet(self._landing)
        files.make_folder(self._spark, self._landing)
        self._waiting = [f"{staging_dir}/{name}" for name in partition_names]

    def release(self, n_deliveries: int) -> DataFrame:
        """Move the next deliveries to the landing folder and return a stream over that folder."""
        delivery_paths, self._waiting = (
            self._waiting[:n_deliveries],
            self._waiting[n_deliveries:],
        )
        n_files = max(
            (files.count_files(self._spark, path) for path in delivery_paths), default=1
        )
        for path in delivery_paths:
            files.rename(
                self._spark, path, f"{self._landing}/{path.rpartition('=')[2]}"
            )
        files_per_batch = min(n_files, MAX_FILES_PER_BATCH)
        return read_landing_stream(
            self._spark, self._landing, self._schema, files_per_batch
        )
