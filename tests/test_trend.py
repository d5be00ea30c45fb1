"""Every month of the score trend against a scorecard of its own."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from reefscore.functions import is_finite
from reefscore.operators.scorecard import scorecard
from reefscore.operators.trend import NEVER, accumulate, monthly_scores
from reefscore.plans.scoring import score_trend_by_upload_month
from reefscore.sources import SCORE_COLUMNS, latest_uploads, read_table

TABLES = ("sample_metadata", "count_records", "length_records", "life_history")


def same(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(x is y or (None not in (x, y) and x == pytest.approx(y, rel=1e-9)) for x, y in zip(a, b))


def summary(tables, before: dt.datetime) -> dict:
    """Per synthesis, campaigns and mean scores over the uploads before a moment."""
    metadata, count, length = (t.where(F.col("uploaded_at") < F.lit(before)) for t in tables[:3])
    card = scorecard(latest_uploads(metadata, ["synthesis_id"]), count, length, tables[3], by=["synthesis_id"], materialize=True)
    means = [F.avg(F.when(is_finite(c), F.col(c))) for c in SCORE_COLUMNS]
    return {r[0]: tuple(r)[1:] for r in card.groupBy("synthesis_id").agg(F.count(F.lit(1)), *means).collect()}


def test_months_equal_separate_scorecards(spark):
    root = data_dir("odd")
    tables = [read_table(spark, root, name) for name in TABLES]
    trend = {(r[0], r[1]): tuple(r)[2:] for r in score_trend_by_upload_month(spark, root).collect()}
    months = sorted({month for _, month in trend})
    for month in [*months[3 :: len(months) // 3], months[-1]]:
        after = (month + dt.timedelta(days=32)).replace(day=1)
        want = summary(tables, dt.datetime(after.year, after.month, 1))
        for synthesis in {s for s, m in trend if m == month}:
            assert same(trend[synthesis, month], want.get(synthesis, (0, *[None] * 10)))


def test_later_uploads_change_no_earlier_month(spark):
    metadata, count, length, life = (read_table(spark, data_dir("odd"), name) for name in TABLES)
    cut = F.col("uploaded_at") < F.lit(dt.datetime(2019, 7, 1))
    early = monthly_scores(metadata.where(cut), count.where(cut), length.where(cut), life).collect()
    every = {(r[0], r[1]): r for r in monthly_scores(metadata, count, length, life).collect()}
    assert early and all(same(tuple(every[r[0], r[1]])[2:], tuple(r)[2:]) for r in early)
    assert monthly_scores(metadata.where("false"), count.where("false"), length.where("false"), life).count() == 0


def test_totals_of_rare_keys_are_shuffled_once(spark):
    timed = spark.createDataFrame([("a", 5, 9, 2), ("a", 7, NEVER, 1), (None, 3, NEVER, 4)], "k string, start int, stop int, v long")
    totals = accumulate(timed, ["k"], ["v"], from_start=True, rare=True)
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in totals.collect()} == {
        ("a", 0, 5, 0), ("a", 5, 7, 2), ("a", 7, 9, 3), ("a", 9, NEVER, 1), (None, 0, 3, 0), (None, 3, NEVER, 4)
    }
