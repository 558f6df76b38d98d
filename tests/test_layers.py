"""Tests for the layer jobs' persisted output, failure handling, recovery and idempotency."""

from __future__ import annotations

import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from gridlake.plans.bronze import bronze_ingest, union_deliveries
from gridlake.plans.loads import (
    load_valid_results,
    overwrite_season_partition,
    write_partitioned_by_season,
)
from gridlake.plans.master import ROW_CHECK, JoinFanOutError, build_master, store_master
from gridlake.plans.model_tables import (
    DuplicateEntriesError,
    load_pre_race_features,
    store_feature_table,
)
from gridlake.plans.silver import clean_datasets
from gridlake.plans.updates import AmendedResults, refresh_races
from gridlake.sources.catalog import SCHEMAS, load_datasets, load_table
from gridlake.sources.files import rename
from gridlake.sources.keyed_table import KeyedTable
from gridlake.sources.layer import Layer
from tests.support import (
    assert_same_table,
    inject_failure,
    get_file_mtimes,
    sorted_rows,
    write_tables,
)


@pytest.fixture
def datasets(spark, odd_dir):
    return load_datasets(spark, odd_dir)


def test_bronze_accepts_arbitrary_column_names_in_any_file_order(spark, tmp_path):
    texts = [
        "a,,A,`x`.y,${user.name}\n1,2,oops,4.5,five",
        "a,n\n007,9223372036854775808\n7,1",
    ]
    for i, order in enumerate([texts, texts[::-1]]):
        files = [
            {"file_id": n, "dataset": "a/b", "csv_text": text}
            for n, text in enumerate(order)
        ]
        profile = bronze_ingest(spark, write_tables(tmp_path / str(i), raw_files=files))
        assert sorted_rows(profile.drop("dataset")) == [
            ("", "bigint", 3, 1, 1),
            ("${user.name}", "string", 3, 1, 1),
            ("`x`.y", "double", 3, 1, 1),
            ("a", "bigint", 3, 3, 2),
            ("n", "double", 3, 2, 2),
        ]


def test_union_deliveries_handles_many_distinct_columns(spark):
    headers = [",".join(f"c{file_id}_{i}" for i in range(16)) for file_id in range(630)]
    files = [
        (i, f"set{i % 30}", f"{header}\n{'x,' * 15}1")
        for i, header in enumerate(headers)
    ]
    deliveries = spark.createDataFrame(
        files, "file_id long, dataset string, csv_text string"
    )
    tables, _ = union_deliveries(deliveries)
    dtypes = [dtype for df in tables.values() for _, dtype in df.dtypes]
    assert (dtypes.count("string"), dtypes.count("bigint")) == (630 * 15, 630)
    assert sorted_rows(tables["set29"].select("c629_15").dropna()) == [(1,)]


def test_failed_overwrite_leaves_season_partition_unchanged(spark, tmp_path, datasets):
    write_partitioned_by_season(datasets["race_results"], str(tmp_path))
    before = spark.read.parquet(str(tmp_path)).toArrow()
    with pytest.raises(PySparkException):
        overwrite_season_partition(
            inject_failure(datasets["race_results"], "position = 1"),
            str(tmp_path),
            2024,
        )
    assert_same_table(spark.read.parquet(str(tmp_path)), before)


def test_failed_swap_rolls_back_season_partition(
    spark, tmp_path, datasets, monkeypatch
):
    def fail_staging_rename(session, path, new_path):
        if path.endswith("/new"):
            raise OSError("a failure made up for the test")
        rename(session, path, new_path)

    write_partitioned_by_season(datasets["race_results"], str(tmp_path))
    before = get_file_mtimes(tmp_path / "season=2024")
    monkeypatch.setattr("gridlake.sources.files.rename", fail_staging_rename)
    with pytest.raises(OSError, match="made up"):
        overwrite_season_partition(datasets["race_results"], str(tmp_path), 2024)
    assert before and get_file_mtimes(tmp_path / "season=2024") == before


def test_amendment_preserves_other_columns_even_after_delete(spark, tmp_path):
    key = {"race_id": 1, "driver_name": "a"}
    results = AmendedResults(spark, str(tmp_path))
    attrs = {
        "team": "t",
        "race_date": date(2024, 5, 1),
        "published_at": datetime(2024, 5, 1),
    }
    results.start(
        spark.createDataFrame([key | attrs | {"points": 8}], SCHEMAS["race_results"])
    )
    for i, change in enumerate(
        [{"change_kind": "remove"}, {"change_kind": "set", "position": 2}]
    ):
        amendment = (
            key | change | {"amendment_id": i, "decided_at": datetime(2024, 6, 1)}
        )
        results.merge(spark.createDataFrame([amendment], SCHEMAS["result_amendments"]))
    null_row = dict.fromkeys(SCHEMAS["race_results"].names)
    (stored,) = results.read().collect()
    assert stored.asDict() == null_row | key | attrs | {
        "position": 2,
        "amendment_id": 1,
    }


def test_silver_cleaning_preserves_schema_and_row_count_and_is_idempotent(datasets):
    uppercased = {
        name: df.toDF(*map(str.upper, df.columns)) for name, df in datasets.items()
    }
    silver = clean_datasets(uppercased)
    for name, cleaned_twice in clean_datasets(silver).items():
        assert silver[name].dtypes == datasets[name].dtypes
        assert silver[name].count() == datasets[name].count()
        assert_same_table(cleaned_twice, silver[name])


def test_row_count_check_distinguishes_dropped_rows_from_join_fan_out(
    spark, tmp_path, datasets
):
    gold = Layer(spark, str(tmp_path))
    silver = clean_datasets(datasets)
    with pytest.raises(JoinFanOutError):
        store_master(silver, gold, strict=True)
    assert not gold.holds(ROW_CHECK)

    n_rows = store_master(silver, gold).count()
    results = datasets["race_results"]
    assert gold.load(ROW_CHECK).first().asDict() == {
        "expected_rows": results.count(),
        "actual_rows": n_rows,
        "dropped_rows": results.filter("position IS NULL").count(),
        "multiplied_rows": n_rows - results.filter("position IS NOT NULL").count(),
        "ok": False,
    }


def test_validation_preserves_all_rows_and_accepts_no_duplicate_keys(
    spark, tmp_path, datasets
):
    results = datasets["race_results"]
    circuits = datasets["circuits_metadata"]
    silver, quarantine = (
        Layer(spark, str(tmp_path / name)) for name in ("silver", "quarantine")
    )
    accepted, rejected = load_valid_results(results, circuits, silver, quarantine)
    assert_same_table(accepted.union(rejected.drop("verdict")), results)
    assert (
        accepted.count()
        == accepted.select("race_id", "driver_name").distinct().count()
        > 0
    )


def test_season_overwrite_leaves_other_partitions_unchanged(spark, tmp_path, datasets):
    def get_other_season_mtimes():
        return {
            f: mtime
            for f, mtime in get_file_mtimes(tmp_path).items()
            if "season=2024" not in f
        }

    results = datasets["race_results"]
    path = str(tmp_path)
    write_partitioned_by_season(results, path)
    mtimes_before = get_other_season_mtimes()
    overwrite_season_partition(results, path, 2024)
    after_first_overwrite = spark.read.parquet(path).toArrow()
    overwrite_season_partition(results, path, 2024)
    assert_same_table(spark.read.parquet(path), after_first_overwrite)
    overwrite_season_partition(results.limit(0), path, 2024)
    assert spark.read.parquet(path).filter("season = 2024").isEmpty()
    assert get_other_season_mtimes() == mtimes_before


def test_amendment_merge_is_order_independent(spark, tmp_path, odd_dir, datasets):
    amendments = load_table(spark, odd_dir, "result_amendments")
    single_batch, out_of_order = (
        AmendedResults(spark, str(tmp_path / name)) for name in "ab"
    )
    single_batch.start(datasets["race_results"])
    single_batch.merge(amendments)
    for day in (3, 2, 1, 2):
        out_of_order.start(datasets["race_results"])
        out_of_order.merge(amendments.filter(f"day(decided_at) = {day}"))
    assert_same_table(out_of_order.read(), single_batch.read())


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, tmp_path, datasets
):
    silver = clean_datasets(datasets)
    master = KeyedTable(spark, str(tmp_path), ["race_id"])
    results = silver["race_results"]
    is_late = "month(published_at) > 9"
    master.replace(
        build_master(silver | {"race_results": results.filter(f"NOT {is_late}")})
    )
    rebuilt = build_master(silver).toArrow()
    assert master.read().count() < rebuilt.num_rows
    for _ in range(2):
        refresh_races(master, silver, results.filter(is_late).select("race_id"))
        assert_same_table(master.read(), rebuilt)


def test_feature_table_rejects_duplicate_entries(spark, tmp_path, odd_dir):
    features = load_pre_race_features(spark, odd_dir)
    with pytest.raises(DuplicateEntriesError):
        store_feature_table(features.union(features), Layer(spark, str(tmp_path)))
    assert not get_file_mtimes(tmp_path)
