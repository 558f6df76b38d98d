"""CSV files, layers and keyed tables. Awkward and corrupt contents are made up for the tests."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import NumberFormatException, PySparkException

from gridlake.functions.cells import ALL_MISSING_TOKENS
from gridlake.sources.csv_faults import MalformedCsvError
from gridlake.sources.csv_files import read_csv, read_written_csv, write_csv
from gridlake.sources.deliveries import read_deliveries, records
from gridlake.sources.keyed_table import Batch, KeyedTable
from gridlake.sources.layer import IncompleteTableError, Layer, MissingTableError
from tests.support import (
    assert_same_table,
    inject_failure,
    get_file_mtimes,
    sorted_rows,
)

SPECIAL_CHARACTERS = (
    ' a,"\\#\t\r\n\0é\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}\N{RACING CAR}'
)
SPECIAL_CHARACTER_TEXT = st.text(SPECIAL_CHARACTERS, min_size=1, max_size=6)


def test_read_csv_infers_types_and_keeps_dates_and_times_as_strings(spark, tmp_path):
    path = tmp_path / "laps.csv"
    path.write_text(
        "Whole No,real,flag,lap.time,day,blank\r\n"
        "1,1,True,1:32:03.897,2024-03-02,\r\n"
        'NA,2.5,false,"a ""b"", c",None,nan\r\n'
    )
    df = read_csv(spark, str(path))
    assert df.columns == ["Whole No", "real", "flag", "lap.time", "day", "blank"]
    types = [data_type for _, data_type in df.dtypes]
    assert types == ["bigint", "double", "boolean", "string", "string", "double"]
    assert sorted_rows(df) == [
        (1, 1.0, True, "1:32:03.897", "2024-03-02", None),
        (None, 2.5, False, 'a "b", c', None, None),
    ]


def test_explicit_schema_accepts_null_tokens_and_rejects_invalid_values(
    spark, tmp_path
):
    schema = spark.createDataFrame([], "id int, day date").schema
    (tmp_path / "good.csv").write_text("id,day\nN/A,2024-03-02\n")
    (tmp_path / "bad.csv").write_text("id,day\none,\n")
    valid_df = read_csv(spark, str(tmp_path / "good.csv"), schema)
    assert sorted_rows(valid_df) == [(None, date(2024, 3, 2))]
    with pytest.raises(NumberFormatException):
        read_csv(spark, str(tmp_path / "bad.csv"), schema).collect()


@given(texts=st.lists(SPECIAL_CHARACTER_TEXT, min_size=150, max_size=200))
def test_csv_round_trip_is_lossless(spark, tmp_path, texts):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123_456)
    texts = [*texts, "None", '"\0', "x" * 50_000]
    rows = [(text, 2**63 - 1, 0.1 + 0.2, timestamp, text) for text in texts]
    schema = "first string, id long, x double, at timestamp_ntz, last string"
    df = spark.createDataFrame([*rows, (None,) * 5], schema)
    write_csv(df, str(tmp_path / "export"))
    reloaded_df = read_written_csv(spark, str(tmp_path / "export"), df.schema)
    assert sorted_rows(reloaded_df) == sorted_rows(df)


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    df = spark.createDataFrame([("a",), (None,), ("",)], "only string")
    reloaded_df = Layer(spark, str(tmp_path)).save("t", df, "csv")
    assert sorted_rows(reloaded_df) == [("a",), (None,), (None,)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_save_overwrites_and_load_restores_schema(spark, tmp_path, file_format):
    layer = Layer(spark, str(tmp_path))
    df = spark.createDataFrame(
        [("007", date(2024, 3, 2), None)], "code string, day date, n int"
    )
    layer.save("t", spark.range(5), file_format)
    layer.save("t", df, file_format)
    assert_same_table(layer.load("t"), df)
    assert_same_table(layer.save("t", df.limit(0), file_format), df.limit(0))


def test_parquet_takes_precedence_over_csv_even_when_corrupt(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    layer.save("t", spark.range(1), "csv")
    layer.save("t", spark.range(2))
    assert layer.load("t").count() == 2
    with pytest.raises(FileExistsError):
        layer.save("t", spark.range(3), "csv")
    for part_file in Path(layer.path("t")).glob("part-*"):
        part_file.write_text("no longer Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        layer.load("t").collect()
    with pytest.raises(MissingTableError):
        layer.load("other")


def test_table_without_commit_marker_loads_only_from_external_layer(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    spark.range(3).write.parquet(layer.path("t"))
    assert not layer.holds("t")
    with pytest.raises(IncompleteTableError):
        layer.load("t")
    assert Layer(spark, str(tmp_path), foreign=True).load("t").count() == 3


def test_table_name_cannot_cause_path_traversal(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "layer"))
    assert (
        layer.save("../up *", spark.range(3)).count()
        == layer.load("../up *").count()
        == 3
    )
    assert [path.name for path in tmp_path.iterdir()] == ["layer"]


def test_delivered_csv_files_are_parsed_into_records(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '"Lap, No",B\r\n\r\n1,"x,""y"""\r\n'.encode("utf-8-sig")
    )
    (tmp_path / "b.csv").write_text('b\nNA\n1,2\n"open\n')
    records_df = records(read_deliveries(spark, {"laps": f"{tmp_path}/*.csv"}))
    assert records_df.select("file_id").distinct().count() == 2
    assert sorted_rows(records_df.select("line_no", "header", "cells", "reason")) == [
        (2, ["b"], [None], None),
        (3, ["b"], ["1", "2"], "surplus_fields"),
        (3, ["lap,_no", "b"], ["1", 'x,"y"'], None),
        (4, ["b"], None, "broken_quoting"),
    ]


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "k string, v int")


def test_replace_upserts_by_key_without_rewriting_existing_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.replace(create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1), (None, 1)))
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace(create_key_value_df(spark, ("a", 3), (None, 2), (None, 2), ("c", 1)))
    assert sorted_rows(table.read()) == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
        (None, 2),
        (None, 2),
    ]
    assert sorted_rows(table.read(version=1)) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        (None, 1),
    ]
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.replace(create_key_value_df(spark, ("a", 1), ("b", 1)))
    updates_df = create_key_value_df(spark, ("a", 2), ("b", 2))
    with pytest.raises(PySparkException):
        table.replace(inject_failure(updates_df, "k = 'b'"))
    assert sorted_rows(table.read()) == [("a", 1), ("b", 1)]
    table.replace(updates_df)
    assert_same_table(table.read(), updates_df)


def test_batches_are_idempotent_and_partitions_are_compacted_independently(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=2, key_span=10)
    table.replace(spark.range(30).selectExpr("id", "0 AS v"))
    for batch_id in range(4):
        table.replace(
            spark.sql(f"SELECT 25L AS id, {batch_id} AS v"), Batch("stream", batch_id)
        )
    stale_df = spark.sql("SELECT 25L AS id, 99 AS v")
    table.replace(stale_df, Batch("stream", 3))
    with pytest.raises(ValueError, match="already holds batch 3"):
        table.replace(stale_df, Batch("stream", 2))
    assert sorted_rows(table.read()) == [(n, 3 if n == 25 else 0) for n in range(30)]
    assert get_scanned_partitions(table.read()) == {(1, 0), (1, 1), (4, 2), (5, 2)}


def get_scanned_partitions(df):
    matches = (
        re.search(r"_write=(\d+)-\w+/_part=(\d+)", path) for path in df.inputFiles()
    )
    return {(int(match[1]), int(match[2])) for match in matches}


@pytest.mark.parametrize("key_span", [None, 100])
def test_lookup_of_distant_keys_prunes_other_partitions(spark, tmp_path, key_span):
    table = KeyedTable(spark, str(tmp_path), ["id"], key_span=key_span)
    table.replace(spark.range(1000))
    matched_df = table.lookup(spark.sql("SELECT explode(array(3, 998)) AS id"))
    assert sorted_rows(matched_df) == [(3,), (998,)]
    assert (
        len(get_scanned_partitions(matched_df))
        <= 2
        < len(get_scanned_partitions(table.read()))
    )


MALFORMED_CSV_ROWS = {
    "surplus_fields": ["2,Smith, Jr.,7", '2,"two\nlines",7,8'],
    "broken_quoting": ['2,"Smith,7', '2,Smith,"7', '2,"Smith" Jr.,7'],
}


@pytest.mark.parametrize("reason", MALFORMED_CSV_ROWS)
def test_malformed_csv_raises_with_reason_and_file_name(spark, tmp_path, reason):
    for line in MALFORMED_CSV_ROWS[reason]:
        (tmp_path / "t.csv").write_text(f"a,b,c\n1,x,2\n{line}\n" + "3,y,4\n" * 50)
        with pytest.raises(MalformedCsvError, match=f"{reason} in .*t.csv"):
            Layer(spark, str(tmp_path), foreign=True).load("t")
        with pytest.raises(MalformedCsvError):
            read_csv(spark, str(tmp_path / "t.csv"), line_breaks_in_cells=False)


def test_read_csv_accepts_short_rows_embedded_quotes_and_multiline_fields(
    spark, tmp_path
):
    path = tmp_path / "t.csv"
    path.write_text('a,b\n1\nn/a,13" rim\n#N/A,"x\n,,,\n"",""\n"\n4,null\n')
    df = read_csv(spark, str(path), missing=ALL_MISSING_TOKENS)
    assert sorted_rows(df) == [
        (1, None),
        (4, None),
        (None, '13" rim'),
        (None, 'x\n,,,\n","\n'),
    ]


def test_layer_compresses_parquet_with_zstd(spark, tmp_path):
    Layer(spark, str(tmp_path)).save("t", spark.range(0, 9, 1, 1))
    (part_file,) = (tmp_path / "t.parquet").glob("part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_keyed_table_can_be_written_without_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], key_span=5, gather_parts=False)
    table.replace(spark.range(0, 30, 1, 3).selectExpr("id % 10 AS k"))
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 3 * 2
    table.replace(spark.range(1, 10).toDF("k"))
    assert sorted_rows(table.read()) == [(0,), (0,), *((k,) for k in range(10))]
