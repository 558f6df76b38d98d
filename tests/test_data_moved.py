"""Tests for the shuffle volume and parallelism of master table jobs."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridlake.operators.cleaning import build_cleaning_plan
from gridlake.operators.drift import build_drift_report
from gridlake.operators.information import categorical_mutual_information
from gridlake.operators.joins import Lookup, left_join_all
from gridlake.operators.profile import (
    categorical_cardinality,
    column_profile,
    duplicate_rows,
    key_multiplicity,
    find_identifier_candidates,
)
from gridlake.operators.skew import JOIN_TASK_ROWS_SETTING
from gridlake.plans.report import REPORT_TABLES
from gridlake.registry import jobs
from gridlake.session import temporary_settings
from gridlake.sources.catalog import DATASETS
from gridlake.workspace import shared_folder, storing_in
from tests.support import assert_same_table, physical_plan, sorted_rows, write_tables

N_RACES = 240
N_JOIN_TASKS = 12
N_VALUES = 50_000


@pytest.fixture
def many_races(spark, tmp_path):
    """A folder of races, made up for the test, with more rows than the session's tasks hold."""
    names = dict.fromkeys(["driver_name", "team", "constructor"], "a")
    rows = [
        {"race_id": i, "race_round": i, "position": 1, **names} for i in range(N_RACES)
    ]
    tables = (
        "race_results",
        "qualifying_results",
        "driver_standings",
        "constructor_standings",
    )
    settings = {
        JOIN_TASK_ROWS_SETTING: str(len(tables) * N_RACES // N_JOIN_TASKS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings), storing_in(str(tmp_path / "out")):
        yield write_tables(tmp_path / "in", **dict.fromkeys(tables, rows))


@pytest.fixture
def unsorted_codes(spark):
    return spark.range(0, N_VALUES, 1, 2).selectExpr(
        f"concat(substr(md5(string(id % 997)), 1, 20), id * 7919 % {N_VALUES}) AS code"
    )


def master_files(base_dir):
    return list(base_dir.glob("out/**/master_table.parquet/part-*"))


def get_race_join_partition_counts(df):
    shuffles = re.findall(
        r"race_id#\d+L, 0\), (\d+)\), REPARTITION_BY_NUM", physical_plan(df)
    )
    return [int(n_partitions) for n_partitions in shuffles]


def count_shuffles_with_column(df, column):
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", physical_plan(df))
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in shuffle_inputs)


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return the row count of each shuffle stage in its plan."""
    df.collect()
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)\)", physical_plan(df))
    assert counts
    return [float(count) for count in counts]


def measure_shuffle_bytes(spark, build_df):
    """Return the sorted rows of ``build_df()`` and the shuffle bytes written to compute them."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file for root in local_dirs for file in Path(root).glob("*/shuffle_*.data")
        }

    existing = list_shuffle_files()
    df = build_df()
    return sorted_rows(df), sum(
        file.stat().st_size for file in list_shuffle_files() - existing
    )


def test_cleaning_plan_does_not_shuffle_non_identifier_values(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "timestamp_micros(id) AS moment", "string(nullif(id DIV 2, 0)) AS pairs"
    )
    plan = build_cleaning_plan(df)
    assert max(get_shuffle_row_counts(plan)) < 10
    assert sorted_rows(plan) == [
        ("moment", "keep", 0, None),
        ("pairs", "keep", 2, None),
    ]


@pytest.mark.parametrize(
    ("n_bytes", "names"), [(1, ["own", "cycle"]), (10**6, ["own"])]
)
def test_column_with_undetected_duplicates_remains_identifier_candidate(
    spark, n_bytes, names
):
    df = spark.range(0, 100, 1, 2).selectExpr(
        "string(id) AS own",
        "string(id % 10) AS cycle",
        "'x' AS flat",
        "string(NULL) AS gaps",
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        assert find_identifier_candidates(df, 80, n_bytes) == names


def test_string_column_with_cross_partition_duplicates_is_not_identifier(spark):
    df = spark.range(0, 100, 1, 2).selectExpr("string(id % 50) AS twice")
    assert sorted_rows(build_cleaning_plan(df)) == [("twice", "keep", 0, None)]


def test_gold_master_parallelism_scales_with_row_count(spark, many_races, tmp_path):
    assert jobs()["gold_master"](spark, many_races).count() == N_RACES
    assert len(master_files(tmp_path)) == N_JOIN_TASKS


@pytest.mark.parametrize(
    "kinds", [("bigint", "bigint"), ("string", "string"), ("int", "double")]
)
def test_group_keys_match_across_types_and_distinguish_null_from_zero(
    spark, as_if_large, kinds
):
    facts, lookup = (
        spark.range(3).selectExpr(
            f"CAST(nullif(id, 2) AS {dtype}) AS g", "1 AS k", f"id AS {name}"
        )
        for dtype, name in zip(kinds, "xy")
    )
    lookups = [
        Lookup(lookup, ["g", "k"]),
        Lookup(spark.range(1, 2).toDF("z"), {"k": "z"}),
    ]
    joined = left_join_all(facts, lookups, group="g")
    assert sorted_rows(joined.select("x", "y", "z")) == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_schema_profile_parallelism_scales_with_row_count(spark, many_races):
    assert get_race_join_partition_counts(
        jobs()["schema_profile"](spark, many_races)
    ) == [N_JOIN_TASKS]


def test_gold_report_master_parallelism_scales_with_row_count(
    spark, many_races, tmp_path
):
    report = jobs()["gold_report"](spark, many_races)
    assert ("shape", "master_table", "rows", N_RACES) in sorted_rows(report)
    assert len(master_files(tmp_path)) == N_JOIN_TASKS


def test_drift_report_scans_input_once_for_numeric_and_string_columns(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame(
        [(0, ""), (1, None), (2, ""), (3, "b")], "x bigint, word string"
    )
    instrumented = df.coalesce(1).mapInArrow(count_batch_rows, df.schema)
    assert sorted_rows(build_drift_report(instrumented, "x = 2 OR word <=> 'b'")) == [
        ("word", "text", 1, 2, 0.5, 0.0, 1, 0.5),
        ("x", "numeric", 2, 2, 0.0, 0.0, 2, 1.0),
    ]
    assert rows_read.value == 4


def test_duplicate_row_counts_shuffles_only_input_fingerprints(spark, many_races):
    counts = jobs()["duplicate_row_counts"](spark, many_races)
    assert count_shuffles_with_column(counts, "_groupingexpression") == len(DATASETS)
    assert ("master_table", N_RACES, 0, 0) in sorted_rows(counts)


def test_master_duplicates_reuses_join_partitioning(spark, many_races):
    count = jobs()["master_duplicates"](spark, many_races)
    assert count_shuffles_with_column(count, "_groupingexpression") == 0
    assert sorted_rows(count) == [(0,)]


def test_missing_report_parallelism_scales_with_row_count(spark, many_races):
    assert get_race_join_partition_counts(
        jobs()["missing_report"](spark, many_races)
    ) == [N_JOIN_TASKS]


def test_pre_race_scores_write_no_string_columns_except_join_keys(
    spark, many_races, tmp_path
):
    shared_folder(spark)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "gridlake.workspace.shared_folder", lambda _: str(tmp_path / "shared")
        )
        scores = jobs()["pre_race_mutual_information"](spark, many_races)
    fields = [
        field
        for file in tmp_path.glob("shared/**/part-*")
        for field in pq.read_schema(file)
    ]
    assert {f.name for f in fields if f.type == "string"} == {
        "driver_name",
        "constructor",
    }
    assert {"total_points", "races_entered"} <= {
        name for name, *_ in sorted_rows(scores)
    }


def test_categorical_mutual_information_shuffles_values_once(spark, many_races):
    assert (
        count_shuffles_with_column(
            jobs()["categorical_mutual_information"](spark, many_races), "value"
        )
        == 1
    )


def test_explicit_classes_give_same_scores_and_must_cover_all_labels(spark):
    df = spark.range(40).selectExpr(
        "id % 3 AS label", "string(nullif(id % 7, 0)) AS word"
    )
    assert_same_table(
        categorical_mutual_information(df, "label", classes=(0, 1, 2, 3)),
        categorical_mutual_information(df, "label"),
    )
    with pytest.raises(Exception, match="none of the named classes"):
        categorical_mutual_information(df, "label", classes=(0, 1)).collect()


def test_categorical_cardinality_parallelism_scales_with_row_count(spark, many_races):
    ranking = jobs()["categorical_cardinality"](spark, many_races)
    assert get_race_join_partition_counts(ranking) == [N_JOIN_TASKS]


def test_column_profile_shuffles_few_bytes_per_distinct_value(spark, unsorted_codes):
    rows, n_bytes = measure_shuffle_bytes(
        spark, lambda: column_profile(unsorted_codes).select("n_non_null", "n_distinct")
    )
    assert rows == [(N_VALUES, N_VALUES)]
    assert 0 < n_bytes < 18 * N_VALUES


def test_column_profile_deduplicates_values_across_batches(spark, monkeypatch):
    monkeypatch.setattr("gridlake.operators.profile.COUNTED_BYTES", 1)
    rows = [(0, 0.0, ""), (None, -0.0, None), (0, float("nan"), "é"), (7, None, "")] * 3
    df = spark.createDataFrame(rows, "a bigint, b double, c string").coalesce(1)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        assert sorted_rows(column_profile(df)) == [
            ("a", 1, "bigint", 12, 9, 2, None),
            ("b", 2, "double", 12, 6, 1, None),
            ("c", 3, "string", 12, 9, 2, 3),
        ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("duplicates", [(60_000, 2000, 2000)]),
        ("key_multiplicity", [(1, 56_000), (2, 2000)]),
    ],
)
def test_report_counts_duplicates_within_race_partitions(spark, name, expected):
    master = spark.range(0, 60_000, 1, 2).selectExpr(
        "id DIV 30 AS race_id", "string(id % 30 % 29) AS driver_name"
    )
    rows, n_bytes = measure_shuffle_bytes(spark, lambda: REPORT_TABLES[name](master))
    assert rows == expected
    assert 0 < n_bytes < 60_000


@pytest.mark.parametrize(
    ("n_rows", "group"), [(200, "id DIV 9"), (200, "id % 5"), (0, "id")]
)
def test_duplicate_counts_are_independent_of_data_layout(spark, n_rows, group):
    df = spark.range(0, n_rows, 1, 3).selectExpr(
        f"nullif({group}, 1) AS g",
        "array(0D, -0D, double('nan'), NULL, 1D, 2D)[id % 6] AS k",
    )
    keys, weight_expr = ["g", "k"], "1 + g % 2"
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert_same_table(duplicate_rows(df, stored_by="g"), duplicate_rows(df))
        assert_same_table(
            key_multiplicity(df, keys, weight_expr, stored_by="g"),
            key_multiplicity(df, keys, weight_expr),
        )
    with pytest.raises(ValueError, match="not part of the key"):
        key_multiplicity(df, ["k"], stored_by="g")


def test_missing_report_counts_nulls_without_shuffling_values(spark, tmp_path):
    # Use random synthetic text so shuffle compression cannot hide the size of the notes.
    notes = [random.Random(i).randbytes(2000).hex() for i in range(N_RACES)]
    entries = [
        {"race_id": i, "driver_name": "a", "position": 1} for i in range(N_RACES)
    ]
    data_dir = write_tables(
        tmp_path,
        race_results=[
            row | {"steward_notes": note} for row, note in zip(entries, [None, *notes])
        ],
        qualifying_results=[
            row | {"q1_time": note} for row, note in zip(entries[2:], notes)
        ],
    )

    def get_missing_counts():
        report = jobs()["missing_report"](spark, data_dir)
        return report.filter("table_name = 'master_table'").select(
            "column_name", "n_missing"
        )

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows, n_bytes = measure_shuffle_bytes(spark, get_missing_counts)
    assert {("steward_notes", 1), ("q1_time", 2), ("q2_time", 2)} <= set(rows)
    assert 0 < n_bytes < sum(map(len, notes)) / 4


def test_categorical_cardinality_shuffles_few_bytes_per_distinct_value(
    spark, unsorted_codes
):
    rows, n_bytes = measure_shuffle_bytes(
        spark, lambda: categorical_cardinality(unsorted_codes)
    )
    assert rows == [("code", N_VALUES, 1.0, min(sorted_rows(unsorted_codes))[0], 1, 1)]
    assert 0 < n_bytes < 18 * N_VALUES


def test_categorical_cardinality_is_empty_without_string_columns(spark):
    assert sorted_rows(categorical_cardinality(spark.range(3))) == []
