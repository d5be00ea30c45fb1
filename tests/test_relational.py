"""Natural joins with null-matching keys, and pivoted counts."""

from __future__ import annotations

from reefscore.operators.relational import natural_join, pivot_counts


def test_null_keys_match(spark):
    a = spark.createDataFrame([("x", None, 1), ("y", "s", 2)], "c string, s string, v long")
    b = spark.createDataFrame([("x", None, "m1"), ("z", "s", "m2")], "c string, s string, w string")
    rows = natural_join(a, b, "left").orderBy("c").collect()
    assert [tuple(r) for r in rows] == [("x", None, 1, "m1"), ("y", "s", 2, None)]
    full = natural_join(a, b, "full").orderBy("c").collect()
    assert [r["c"] for r in full] == ["x", "y", "z"]


def test_semi_and_anti_partition_the_input(spark):
    a = spark.createDataFrame([(k, i) for i, k in enumerate(["a", "b", None, "a", None, "c"])], "k string, i long")
    b = spark.createDataFrame([("a",), (None,), ("a",)], "k string")
    semi = natural_join(a, b, "left_semi", ["k"])
    anti = natural_join(a, b, "left_anti", ["k"])
    assert semi.count() + anti.count() == a.count()
    assert sorted(r["i"] for r in semi.collect()) == [0, 2, 3, 4], "repeated keys in b do not multiply"


def test_pivot_keeps_absent_values(spark):
    df = spark.createDataFrame([("a", "passed"), ("a", "passed")], "k string, label string")
    row = pivot_counts(df, ["k"], "label", ["failed", "passed"]).first()
    assert (row["failed"], row["passed"]) == (0, 2)
