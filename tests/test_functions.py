"""Column helpers: lenient parsing, two-valued membership, strict sums and percentages."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reefscore.functions import in_set, is_finite, null_if, parse_code, parse_decimal, percent, scientific_name, strict_sum


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("as_text", [True, False])
def test_parse_decimal(spark, as_text):
    rows = [(" -32.10000 ",), ("115",), ("abc",), ("NaN",), ("NA",), ("",), (None,), ("1e5",), (".5",), ("-0",)]
    c = "v" if as_text else F.col("v")
    got = one(spark, parse_decimal(c), "v string", rows)
    assert got == [-32.1, 115.0, None, None, None, None, None, None, 0.5, 0.0]


def test_parse_code(spark):
    rows = [("37123456",), (" 37123456 ",), ("37 123456",), ("37123456a",), (None,)]
    assert one(spark, parse_code("v"), "v string", rows) == [37123456, 37123456, None, None, None]


def test_null_if(spark):
    assert one(spark, null_if("v", "Unknown"), "v string", [("Unknown",), ("o1",), (None,), ("",)]) == [
        None,
        "o1",
        None,
        "",
    ]


@pytest.mark.parametrize("as_text", [True, False])
def test_in_set_is_never_null(spark, as_text):
    c = "v" if as_text else F.col("v")
    got = one(spark, ~in_set(c, ["Fished", "No-Take"]), "v string", [("Fished",), ("No-take",), (None,)])
    assert got == [False, True, True], "a null status is not in the set, so its negation keeps the row"


@pytest.mark.parametrize("as_text", [True, False])
def test_percent(spark, as_text):
    rows = [(1, 4), (0, 0), (3, 0), (None, 5), (5, None)]
    n, d = ("n", "d") if as_text else (F.col("n"), F.col("d"))
    got = one(spark, percent(n, d), "n long, d long", rows)
    assert got[0] == 25.0
    assert math.isnan(got[1])
    assert got[2] == float("inf")
    assert got[3] is None and got[4] is None


@pytest.mark.parametrize("as_text", [True, False])
def test_strict_sum(spark, as_text):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", None)], "k string, v long")
    got = dict(df.groupBy("k").agg(strict_sum("v" if as_text else F.col("v"))).collect())
    assert got == {"a": 3, "b": None}


def test_scientific_name(spark):
    rows = [("Coris", "auricularis"), (None, "sp1"), ("Coris ", "x"), (None, None)]
    got = one(spark, scientific_name("genus", "species"), "genus string, species string", rows)
    assert got == ["Coris auricularis", "NA sp1", "Coris  x", "NA NA"]


def test_is_finite(spark):
    rows = [(1.0,), (float("nan"),), (float("inf"),), (None,)]
    assert one(spark, is_finite("v"), "v double", rows) == [True, False, False, False]


def test_a_final_newline_is_not_part_of_a_number(spark):
    row = spark.createDataFrame([("12\n", "12")], "a string, b string").select(parse_code("a"), parse_code("b")).first()
    assert row[0] is None and row[1] == 12
