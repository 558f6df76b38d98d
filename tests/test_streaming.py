"""Tests for streaming failure recovery and redelivery. See test_definitions for final outputs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gridlake.sources import files
from gridlake.sources.catalog import SCHEMAS
from gridlake.sources.deliveries import to_typed_columns
from gridlake.sources.keyed_table import MANUAL_BATCH, KeyedTable
from gridlake.streaming.enrich import (
    IncrementalPairJoin,
    append_to_parquet,
    grid_and_finish_pairs,
)
from gridlake.streaming.health import maintain_daily_health
from gridlake.streaming.ingest import ingest_files
from gridlake.streaming.replay import read_landing_stream, replay
from gridlake.streaming.results import (
    driver_averages,
    upsert_current_results,
    maintain_driver_totals,
    maintain_last_races,
)
from tests.support import sorted_rows

NOON = datetime(2024, 5, 1, 12)


@dataclass(frozen=True)
class FlakyTable(KeyedTable):
    """A KeyedTable that fails once before and once after committing batch 1."""

    survived: set = field(default_factory=set)

    def replace(self, df, batch=MANUAL_BATCH):
        self._crash_once("before", batch)
        super().replace(df, batch)
        self._crash_once("after", batch)

    def _crash_once(self, crash_point, batch):
        if batch.number == 1 and crash_point not in self.survived:
            self.survived.add(crash_point)
            raise OSError("a crash made up for the test")


class LandingFolder:
    """A landing directory where each delivered file is read as one micro-batch."""

    def __init__(self, spark, tmp_path, table_name):
        self.spark = spark
        self.schema = SCHEMAS[table_name]
        self.folder = tmp_path / table_name
        self.folder.mkdir()
        self.stream = read_landing_stream(
            spark, str(self.folder), self.schema, files_per_batch=1
        )

    def deliver(self, *rows):
        df = self.spark.createDataFrame(rows, self.schema).repartition(1)
        df.write.parquet(str(self.folder), mode="append")


def run(writer, tmp_path, crashes=0):
    writer = writer.option("checkpointLocation", f"{tmp_path}/progress").trigger(
        availableNow=True
    )
    for _ in range(crashes):
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            writer.start().awaitTermination()
    query = writer.start()
    query.awaitTermination()
    return query


def version(race_id, driver_name, offset_hours, **values):
    published_at = NOON + timedelta(hours=offset_hours)
    return {
        "race_id": race_id,
        "driver_name": driver_name,
        "published_at": published_at,
        **values,
    }


def test_replay_delivers_each_row_exactly_once_across_restarts(spark):
    batches, start_batch_ids = {}, []

    def build_writer(stream_df):
        start_batch_ids.append(len(batches))
        return stream_df.writeStream.foreachBatch(
            lambda df, batch_id: batches.update({batch_id: sorted_rows(df)})
        )

    replay(build_writer, spark.range(0, 300, 1, 2))
    assert start_batch_ids == [0, 2]
    assert list(batches) == [0, 1, 2]
    assert sorted(row for rows in batches.values() for row in rows) == sorted_rows(
        spark.range(300)
    )


def test_corrections_are_applied_exactly_once_across_crashes(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "race_results")
    duplicate_row = version(2, "a", 9, position=2, points=18)
    source.deliver(
        version(1, "a", 1, position=1, points=25), version(1, "b", 1, position=2)
    )
    source.deliver(version(1, "a", 2, position=5), version(1, "b", 2), duplicate_row)
    source.deliver(version(1, "a", 0, position=9, points=2), duplicate_row)
    applied_results = FlakyTable(
        spark, str(tmp_path / "counted"), ["race_id", "driver_name"]
    )
    totals = FlakyTable(spark, str(tmp_path / "totals"), ["driver_name"])
    run(
        maintain_driver_totals(source.stream, applied_results, totals),
        tmp_path,
        crashes=4,
    )
    assert sorted_rows(driver_averages(totals.read())) == [("a", 2, 3.5, 0.5, 18.0)]


def test_duplicates_are_detected_across_crashes(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "race_results")
    row = version(1, None, 0, points=27)
    for batch in ([row], [row, version(1, "a", 0, position=1)], [row]):
        source.deliver(*batch)
    report = FlakyTable(spark, str(tmp_path / "report"), ["published_on"])
    run(maintain_daily_health(source.stream, report), tmp_path, crashes=2)
    assert sorted_rows(report.read()) == [(NOON.date(), 4, 2, 3, 3, 3, 0)]


def test_files_are_ingested_exactly_once_despite_crashes_and_redelivery(
    spark, tmp_path
):
    def make_raw_file(file_id, csv_text):
        return {"file_id": file_id, "dataset": "laps", "csv_text": csv_text}

    source = LandingFolder(spark, tmp_path, "raw_files")
    first_file = make_raw_file(1, "a,b\n1,NA\n")
    second_file = make_raw_file(2, "B\n2\n3,4")
    source.deliver(first_file, first_file)
    source.deliver(first_file, second_file, make_raw_file(3, ""))
    source.deliver(second_file)
    ledger = FlakyTable(spark, str(tmp_path / "ledger"), ["file_id"])
    bronze_path = str(tmp_path / "bronze")
    quarantine_path = str(tmp_path / "quarantine")
    run(
        ingest_files(source.stream, bronze_path, quarantine_path, ledger),
        tmp_path,
        crashes=2,
    )

    entries = sorted_rows(ledger.read())
    assert entries == [(1, "laps", 1, 0, 1), (2, "laps", 1, 1, 0), (3, "laps", 0, 0, 0)]
    laps_df = spark.read.parquet(f"{bronze_path}/dataset=laps")
    assert sorted_rows(to_typed_columns(laps_df, {"a": "bigint", "b": "bigint"})) == [
        (1, None),
        (None, 2),
    ]
    assert sorted_rows(
        spark.read.parquet(quarantine_path).select("file_id", "line")
    ) == [(2, "3,4")]


@pytest.mark.parametrize("writer", ["current", "totals", "last_races"])
def test_no_data_loss_with_seed_data_manual_upserts_and_new_checkpoints(
    spark, tmp_path, writer
):
    keys = ["driver_name"] if writer == "last_races" else ["race_id", "driver_name"]
    source = LandingFolder(spark, tmp_path, "race_results")
    table = KeyedTable(spark, f"{tmp_path}/t", keys)
    totals = KeyedTable(spark, f"{tmp_path}/totals", ["driver_name"])
    stream_writer, extra_columns = {
        "current": (
            upsert_current_results(source.stream, table),
            ["team", "finish_status"],
        ),
        "totals": (maintain_driver_totals(source.stream, table, totals), []),
        "last_races": (maintain_last_races(source.stream, table), []),
    }[writer]
    columns = [
        "race_id",
        "driver_name",
        "position",
        "points",
        "published_at",
        *extra_columns,
    ]

    for race_id, manual_driver, streamed_driver in [(1, "a", "b"), (2, "c", "d")]:
        manual_df = spark.createDataFrame(
            [version(race_id, manual_driver, 0, position=1)], source.schema
        )
        table.replace(manual_df.select(*columns))
        source.deliver(version(race_id, streamed_driver, 0, position=2))
        run(stream_writer, tmp_path / f"checkpoint{race_id}")
    expected = [("a", 1), ("b", 2), ("c", 1), ("d", 2)]
    assert sorted_rows(table.read().select("driver_name", "position")) == expected
    if writer == "totals":
        assert sorted_rows(totals.read().select("driver_name", "positions")) == expected


def test_health_report_rejects_writer_with_different_checkpoint(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "race_results")
    source.deliver(version(1, "a", 0))
    stream_writer = maintain_daily_health(
        source.stream, KeyedTable(spark, f"{tmp_path}/t", ["published_on"])
    )
    run(stream_writer, tmp_path / "first")
    with pytest.raises(StreamingQueryException, match="another writer"):
        run(stream_writer, tmp_path / "second")


def test_bronze_and_ledger_stay_consistent_after_crashes_with_checkpoint_loss(
    spark, tmp_path
):
    source = LandingFolder(spark, tmp_path, "raw_files")
    bronze_path = f"{tmp_path}/bronze"
    for file_id in range(3):
        source.deliver(
            {"file_id": file_id, "dataset": f"set{file_id}", "csv_text": "a\n1"}
        )
    ledger = FlakyTable(spark, f"{tmp_path}/ledger", ["file_id"])
    stream_writer = ingest_files(
        source.stream, bronze_path, f"{tmp_path}/quarantine", ledger
    )
    for crash_point in ("before", "after"):
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            run(stream_writer, tmp_path / crash_point)
    run(stream_writer, tmp_path / "last")
    for df in (spark.read.parquet(bronze_path), ledger.read()):
        assert sorted_rows(df.select("file_id")) == [(0,), (1,), (2,)]


def test_max_delay_bounds_stream_join_state(spark, tmp_path):
    results, qualifying = (
        LandingFolder(spark, tmp_path, name)
        for name in ("race_results", "qualifying_results")
    )
    for race_id, hours in enumerate([0, 1000]):
        qualifying.deliver(version(race_id, "a", hours, qualifying_position=5))
        results.deliver(
            *(
                version(race_id, "a", hours + delay, position=2)
                for delay in (-1, 0, 72, 73)
            )
        )
    pairs_df = grid_and_finish_pairs(
        results.stream, qualifying.stream, max_delay="7 days"
    )
    query = run(append_to_parquet(pairs_df, str(tmp_path / "pairs")), tmp_path)

    output_df = spark.read.parquet(str(tmp_path / "pairs"))
    delays_df = output_df.selectExpr(
        "race_id", "timestampdiff(HOUR, qualifying_at, result_at) AS hours"
    )
    assert sorted_rows(delays_df) == [(0, 0), (0, 72), (1, 0), (1, 72)]
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_row_counts["symmetricHashJoin"] == 5


def test_incremental_join_writes_pairs_exactly_once_without_state_store(
    spark, tmp_path, monkeypatch
):
    results, qualifying = (
        LandingFolder(spark, tmp_path, name)
        for name in ("race_results", "qualifying_results")
    )
    result_rows = [version(race_id, "a", 72, position=2) for race_id in (1, 2)]
    qualifying_rows = [
        version(race_id, "a", 0, qualifying_position=5) for race_id in (1, 2)
    ]
    results.deliver(result_rows[0], result_rows[0], version(1, "a", 73, position=1))
    qualifying.deliver(qualifying_rows[1])
    pair_join = IncrementalPairJoin(spark, str(tmp_path / "pairs"))
    run(pair_join.follow(results.stream, qualifying.stream), tmp_path)
    assert pair_join.read().isEmpty()

    crash_points = ["after", "before"]
    original_rename = files.rename

    def failing_rename(*args):
        crash_point = crash_points.pop()
        if crash_point == "after":
            original_rename(*args)
        raise OSError("a crash made up for the test")

    results.deliver(*result_rows)
    qualifying.deliver(*qualifying_rows)
    with monkeypatch.context() as patch:
        patch.setattr(files, "rename", failing_rename)
        run(pair_join.follow(results.stream, qualifying.stream), tmp_path, crashes=2)
    results.deliver(*result_rows)
    query = run(pair_join.follow(results.stream, qualifying.stream), tmp_path)
    assert sorted_rows(pair_join.read().select("race_id", "grid_to_finish_delta")) == [
        (1, 3),
        (2, 3),
    ]
    assert not query.lastProgress.stateOperators
