"""Jobs without reference SQL, checked against plain Python over their own inputs."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from reefscore.operators.survey import TAXON
from reefscore.plans import checking, exploring, scoring
from reefscore.sources import latest_uploads, read_table
from reefscore.sources.schemas import SCORE_COLUMNS


def finite(v):
    return v is not None and not math.isnan(v) and not math.isinf(v)


def key(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)


def test_all_syntheses_equal_separate_runs(spark, tmp_path):
    root = data_dir("odd")
    together = {key(r) for r in scoring.scorecard_all_syntheses(spark, root, out=str(tmp_path / "all")).collect()}
    synths = [r[0] for r in read_table(spark, root, "sample_metadata").select("synthesis_id").distinct().collect()]
    separate = set()
    for s in synths:
        for r in scoring.build_scorecard(spark, root, synth=s).collect():
            separate.add(key((s, *r)))
    assert together == separate


def test_synthesis_summary_means(spark):
    root = data_dir("odd")
    card = scoring.scorecard_all_syntheses(spark, root).collect()
    want = {}
    by = defaultdict(list)
    for r in card:
        by[r["synthesis_id"]].append(r)
    for s, rows in by.items():
        means = []
        for c in SCORE_COLUMNS:
            vals = [r[c] for r in rows if finite(r[c])]
            means.append(sum(vals) / len(vals) if vals else None)
        want[s] = (len(rows), *means)
    got = {r[0]: tuple(r[1:]) for r in scoring.synthesis_score_summary(spark, root).collect()}
    assert set(got) == set(want)
    for s in want:
        for g, w in zip(got[s], want[s]):
            assert (g is None and w is None) or abs(g - w) < 1e-9


def test_worst_campaigns(spark):
    root = data_dir("odd")
    card = scoring.build_scorecard(spark, root).collect()
    got = {(r["score"], r["rank"]): (r["campaignid"], r["value"]) for r in scoring.worst_campaigns_by_score(spark, root).collect()}
    for c in SCORE_COLUMNS:
        vals = [(r["campaignid"], r[c]) for r in card if r["campaignid"] is not None and r[c] is not None and not math.isnan(r[c])]
        low = scoring.LOW_IS_WORSE[c]
        vals.sort(key=lambda x: ((x[1] if low else -x[1]), x[0]))
        for i, (campaign, value) in enumerate(vals[:10], start=1):
            assert got[(c, i)] == (campaign, value)
        assert (c, len(vals[:10]) + 1) not in got


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    root = data_dir("odd")
    out = exploring.approx_length_quantiles_by_taxon(spark, root).collect()
    values = defaultdict(list)
    for r in read_table(spark, root, "length_records").where(F.col("length_mm").isNotNull()).select(*TAXON, "length_mm").collect():
        if not math.isnan(r[3]) and not math.isinf(r[3]):
            values[tuple(r[:3])].append(r[3])
    assert len(out) == len(values)
    for r in out:
        xs = sorted(values[tuple(r[:3])])
        n = len(xs)
        assert r["n"] == n
        for q, p in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == p]
            assert ranks, "every percentile is an observed length"
            assert min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_distinct_sample_sketch_is_close(spark):
    root = data_dir("odd")
    got = dict(exploring.approx_distinct_samples_by_synthesis(spark, root).collect())
    urls = read_table(spark, root, "count_records").select("synthesis_id", "sample_url").unionByName(
        read_table(spark, root, "length_records").select("synthesis_id", "sample_url")
    )
    exact = dict(urls.groupBy("synthesis_id").agg(F.count_distinct("sample_url")).collect())
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_length_outliers_against_their_medians(spark):
    root = data_dir("odd")
    out = checking.length_outliers_by_taxon(spark, root).collect()
    rows = read_table(spark, root, "length_records", "21").where(F.col("length_mm").isNotNull()).collect()
    values = defaultdict(list)
    for r in rows:
        if not math.isnan(r["length_mm"]):
            values[tuple(r[c] for c in TAXON)].append(r["length_mm"])
    # Few enough rows per taxon for the sketch to hold them all: its median is the middle value.
    medians = {taxon: sorted(xs)[math.ceil(len(xs) / 2) - 1] for taxon, xs in values.items()}
    flagged = sorted((r["sample_url"], *r[1:4], r["length_mm"]) for r in out)
    want = sorted(
        (r["sample_url"], *(r[c] for c in TAXON), r["length_mm"])
        for r in rows
        if not math.isnan(r["length_mm"])
        and medians[tuple(r[c] for c in TAXON)] > 0
        and (r["length_mm"] > 5 * medians[tuple(r[c] for c in TAXON)] or r["length_mm"] < medians[tuple(r[c] for c in TAXON)] / 5)
    )
    assert flagged == want and want


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_rejected_counts_by_annotator_add_up_to_score_5(spark, scale):
    root = data_dir(scale)
    rows = checking.campaign_observer_disagreement(spark, root).collect()
    assert len({(r["campaignid"], r["annotator"]) for r in rows}) == len(rows)
    score = {r[0]: r[1] for r in scoring.count_vs_length(spark, root).collect()}
    assert {r["campaignid"] for r in rows} == set(score)
    for campaign, value in score.items():
        own = [r for r in rows if r["campaignid"] == campaign]
        total, rejected = sum(r["count_rows"] for r in own), sum(r["rejected_rows"] for r in own)
        if value is None:
            assert all(r["rejected_percent"] is None for r in own)
        else:
            assert value == pytest.approx(100 - 100 * rejected / total)
