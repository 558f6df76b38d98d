from __future__ import annotations

import math

import pytest

from gridlake.functions.cells import infer_column_type, parse_cell, token_to_null
from gridlake.functions.expressions import literal, aliased_exprs, quoted
from gridlake.functions.fingerprints import row_fingerprint
from gridlake.functions.lap_times import parse_lap_time_millis
from gridlake.functions.names import normalize_name
from gridlake.functions.statistics import digamma, pearson

EULER_GAMMA = 0.5772156649015329


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return {
        row.x: row.y for row in df.select("x", *aliased_exprs(y=expression)).collect()
    }


def test_quoting_preserves_special_characters(spark):
    text = 'it\'s `a` \\ "b" ${java.version} c.d\n'
    result = spark.range(1).selectExpr(f"{literal(text)} AS {quoted('a`b.c')}")
    assert result.first().asDict() == {"a`b.c": text}


def test_parse_lap_time_millis(spark):
    expected = {
        "1:31.447": 91_447,
        "10:00.001": 600_001,
        "0:00.001": 1,
        "01:05.000": 65_000,
    }
    malformed = [
        "00:00.000",
        "1:60.000",
        "1:31.44",
        "100:00.000",
        " 1:31.447",
        "1:31.447\n",
    ]
    expected |= dict.fromkeys([*malformed, "", None])
    assert evaluate_expression(spark, parse_lap_time_millis("x"), expected) == expected


def test_normalize_name(spark):
    expected = {
        "  Cé  NOËL Jr. ": "ce noel",
        "Ce\N{COMBINING ACUTE ACCENT} Jr. Jr.": "ce jr.",
        "Søren Jr": "søren jr",
        "\N{COMBINING ACUTE ACCENT} ": "",
        None: None,
    }
    assert evaluate_expression(spark, normalize_name("x"), expected) == expected


def test_token_to_null_requires_exact_match(spark):
    missing = ["", "NA", "N/A", "NULL", "None", "NaN", "nan", None]
    expected = dict.fromkeys(missing) | {
        text: text for text in (" NA", "null", "NA,N/A", ",", " ")
    }
    assert evaluate_expression(spark, token_to_null("x"), expected) == expected


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        ("bigint", ["-0", "007", str(2**63 - 1)], ["+1", "1.0", " 1", str(2**63)]),
        ("double", ["1", "-1.5", "2.5e-3"], ["1d", "Infinity", "1,5", "-", "."]),
        ("date", ["2024-02-29"], ["2023-02-29", "2024-2-9", "2024-02-09 x"]),
        (
            "timestamp_ntz",
            ["2024-02-29 23:59:59"],
            ["2024-02-29 24:00:00", "2024-02-29"],
        ),
    ],
)
def test_parse_cell_accepts_only_valid_values_for_type(spark, data_type, good, bad):
    parsed = evaluate_expression(spark, parse_cell("x", data_type), good + bad)
    assert {text for text, value in parsed.items() if value is not None} == set(good)


def test_infer_column_type():
    assert (
        infer_column_type(set()) == infer_column_type({"bigint", "double"}) == "double"
    )
    assert infer_column_type({"bigint"}) == "bigint"
    assert infer_column_type({"bigint", "boolean"}) == "string"


def test_digamma_matches_harmonic_numbers(spark):
    expected = {
        n: math.fsum(1 / k for k in range(1, n)) - EULER_GAMMA
        for n in (1, 2, 3, 10, 100_000)
    }
    assert evaluate_expression(
        spark, digamma("x"), expected, "bigint"
    ) == pytest.approx(expected, abs=1e-8)


def test_pearson_skips_incomplete_pairs_and_is_null_for_a_constant(spark):
    rows = zip([1, 2, None, 4, 7], [1, 3, 9, 4, None], [0.1, 0.1, 0.1, 0.1, 5.0])
    df = spark.createDataFrame(rows, "x int, y int, flat double")
    varying_corr, constant_corr = df.selectExpr(
        pearson("x", "y"), pearson("flat", "y")
    ).first()
    assert varying_corr == pytest.approx(13 / 14)
    assert constant_corr is None


def test_fingerprints_distinguish_values_shifted_between_columns(spark):
    rows = [("a", None), (None, "a"), ("ab", ""), ("a", "b"), ("", None), (None, None)]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    assert df.select(
        *aliased_exprs(**row_fingerprint(["x", "y"]))
    ).distinct().count() == len(rows)
