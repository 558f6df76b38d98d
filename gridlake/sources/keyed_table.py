"""A versioned Parquet table that supports atomically replacing rows by key."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from gridlake.functions.expressions import aliased_exprs, quoted, quoted_list
from gridlake.operators.columns import derive, select_columns
from gridlake.operators.joins import keyed_join
from gridlake.operators.versions import latest_per_key
from gridlake.sources import files
from gridlake.sources.layer import MissingTableError

COMMIT_FILE_PATTERN = re.compile(r"(\d+)\.json")


class Batch(NamedTuple):
    """Identifies an update by its writer (e.g. a streaming query) and increasing batch number."""

    writer: str
    number: int

    @classmethod
    def of_stream(cls, batch_df: DataFrame, batch_id: int) -> Batch:
        """Identify the current ``foreachBatch`` batch. A new checkpoint gets a new writer ID."""
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError("no streaming query is running on this thread")
        return cls(query_id, batch_id)


# Sentinel for updates that do not specify a batch.
MANUAL_BATCH = Batch("by-hand", 0)


@dataclass
class _Commit:
    """Version metadata: active writes per partition (oldest first) and last batch per writer."""

    schema: dict
    part_of_row: str
    parts: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in ``folder``, partitioned by its first key and versioned from 1.

    Each key resolves to its rows in the latest write that contains it. An update therefore writes
    only changed rows, modifies no existing file, and is invisible until its commit file is written.
    A partition that reaches ``max_change_sets`` is compacted by the next update to keep reads fast.
    Obsolete writes are not cleaned up automatically. Concurrent writers are not supported.

    With ``key_span``, an integer key is range-partitioned into ranges of that size, which suits
    keys that increase over time. Otherwise keys are hashed into one bucket per shuffle partition.
    The first write fixes the partitioning permanently. Disabling ``gather_parts`` skips the shuffle
    before writing, at the cost of a file per task and partition, which suits few, wide partitions.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    max_change_sets: int = 32
    key_span: int | None = None
    gather_parts: bool = True

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        matches = map(
            COMMIT_FILE_PATTERN.fullmatch,
            files.list_names(self.spark, f"{self.folder}/_receipts"),
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def last_batches(self) -> list[Batch]:
        """Return the last committed batch of each writer."""
        commit = self._receipt()
        return [Batch(*batch) for batch in commit.applied.items()] if commit else []

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest or the given version. Only partitions with change sets need a join."""
        commit = self._receipt(version)
        if not commit:
            raise MissingTableError(f"nothing is stored in {self.folder}")
        base_only_partitions = {
            partition
            for partition, write_ids in commit.parts.items()
            if len(write_ids) == 1
        }
        changed_df = self._merged(commit, commit.parts.keys() - base_only_partitions)
        return self._merged(commit, base_only_partitions).unionByName(changed_df)

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the stored rows for the keys in ``keys_df``, which must have this table's columns.

        Reads only the matching partitions and filters out other keys before merging writes.
        """
        commit = self._receipt(version)
        key = quoted(self.keys[0])
        if not commit:
            return keys_df.limit(0)
        partitions, min_key, max_key = keys_df.selectExpr(
            f"collect_set(string({commit.part_of_row}))", f"min({key})", f"max({key})"
        ).first()
        merged_df = self._merged(commit, partitions, keys_df)
        return merged_df.filter(col(key).between(min_key, max_key) | col(key).isNull())

    def written_by(self, version: int) -> DataFrame:
        """Return the rows a version wrote: its changes and the rest of any compacted partition."""
        commit = self._receipt(version)
        latest_writes = (
            (partition, write_ids[-1]) for partition, write_ids in commit.parts.items()
        )
        version_writes = [
            (partition, write_id)
            for partition, write_id in latest_writes
            if write_id.startswith(f"{version:010d}")
        ]
        return self._scan(commit, version_writes).drop("_write")

    def replace(self, df: DataFrame, batch: Batch = MANUAL_BATCH) -> None:
        """Replace all rows for the keys in ``df``, unless ``batch`` is already committed."""
        version = self.version()
        commit = self._receipt(version) or _Commit(
            df.schema.jsonValue(), self._parting(df)
        )
        last_batch_id = commit.applied.get(batch.writer, -1)
        if batch.number < last_batch_id:
            raise ValueError(
                f"{self.folder} already holds batch {last_batch_id}, which follows {batch}"
            )
        if batch.number == last_batch_id and batch != MANUAL_BATCH:
            return

        to_compact = [
            partition
            for partition, write_ids in commit.parts.items()
            if len(write_ids) > self.max_change_sets
        ]
        if to_compact:
            unchanged_df = keyed_join(
                self._merged(commit, to_compact), df, self.keys, "left_anti"
            )
            df = unchanged_df.unionByName(df)
            commit.parts |= {partition: [] for partition in to_compact}
        write_id = f"{version + 1:010d}-{uuid.uuid4().hex}"
        path = f"{self.folder}/_write={write_id}"
        partitioned_df = derive(df, _part=commit.part_of_row)
        if self.gather_parts:
            partitioned_df = partitioned_df.hint("rebalance", "_part")
        partitioned_df.sortWithinPartitions(
            "_part", quoted(self.keys[0])
        ).write.parquet(path, partitionBy="_part", compression="zstd")
        for name in files.list_names(self.spark, path):
            if name.startswith("_part="):
                commit.parts.setdefault(name.removeprefix("_part="), []).append(
                    write_id
                )
        commit.applied[batch.writer] = batch.number
        files.write_text(
            self.spark, self._receipt_path(version + 1), json.dumps(asdict(commit))
        )

    def newer_rows(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return each key's latest row in ``df`` by ``order_by``, if newer than the stored row.

        The stored row is included as the struct column ``replaced``, which is null for a new key.
        """
        existing_df = self.lookup(df).selectExpr(
            *map(quoted, self.keys), "struct(*) AS replaced"
        )
        existing_order = ", ".join(f"replaced.{quoted(name)}" for name in order_by)
        is_newer = expr(
            f"replaced IS NULL OR struct({quoted_list(order_by)}) > struct({existing_order})"
        )
        latest_df = latest_per_key(df, self.keys, order_by)
        return keyed_join(latest_df, existing_df, self.keys, "left").filter(is_newer)

    def upsert(
        self, df: DataFrame, order_by: Sequence[str], batch: Batch = MANUAL_BATCH
    ) -> None:
        """Upsert the latest row per key by ``order_by``, ignoring duplicate and stale rows."""
        self.replace(select_columns(self.newer_rows(df, order_by), df.columns), batch)

    def _parting(self, df: DataFrame) -> str:
        key_expr = f"CAST({quoted(self.keys[0])} AS {dict(df.dtypes)[self.keys[0]]})"
        if self.key_span:
            return f"coalesce({key_expr} DIV {self.key_span:d}, 0)"
        return f"pmod(xxhash64({key_expr}), {self.spark.conf.get('spark.sql.shuffle.partitions')})"

    def _merged(
        self,
        commit: _Commit,
        partitions: Iterable[str],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        def scan(writes: Sequence[tuple[str, str]]) -> DataFrame:
            df = self._scan(commit, writes)
            return (
                df
                if keys_df is None
                else keyed_join(df, keys_df, self.keys, "left_semi")
            )

        writes = [
            (partition, write_id)
            for partition in partitions
            for write_id in commit.parts.get(partition, ())
        ]
        change_sets = [
            (partition, write_id)
            for partition, write_id in writes
            if write_id != commit.parts[partition][0]
        ]
        if not change_sets:
            return scan(writes).drop("_write")
        latest_writes_df = (
            scan(change_sets)
            .groupBy(*map(quoted, self.keys))
            .agg(*aliased_exprs(_newest="max(_write)"))
        )
        joined_df = keyed_join(scan(writes), latest_writes_df, self.keys, "left")
        return joined_df.filter("_newest IS NULL OR _write = _newest").drop(
            "_write", "_newest"
        )

    def _scan(self, commit: _Commit, writes: Sequence[tuple[str, str]]) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema)
            .add("_write", "string")
            .add("_part", "long")
        )
        paths = [
            f"{self.folder}/_write={write_id}/_part={partition}"
            for partition, write_id in writes
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*paths).drop("_part")

    def _receipt(self, version: int | None = None) -> _Commit | None:
        version = self.version() if version is None else version
        if not version:
            return None
        return _Commit(
            **json.loads(files.read_text(self.spark, self._receipt_path(version)))
        )

    def _receipt_path(self, version: int) -> str:
        return f"{self.folder}/_receipts/{version:010d}.json"
