"""The golden survey: hand-worked expected values for every score and the species views."""

from __future__ import annotations

import math

import pytest

from reefscore.plans import exploring, scoring

NAN, INF = float("nan"), float("inf")

# campaign: scores 1 to 10, then score 5 tested row by row.
EXPECTED = {
    "A": (75.0, 100.0, 100.0, 75.0, 83.3333, 10.0, 10.0, 5.8824, 11.7647, 5.2632, 50.0),
    "B": (50.0, 100.0, 100.0, 100.0, 66.6667, 11.1111, 0.0, 0.0, 0.0, 28.5714, 33.3333),
    "C": (0.0, 100.0, None, 100.0, None, None, None, None, None, None, None),
    "D": (0.0, None, None, None, None, None, None, None, None, None, None),
    "E": (0.0, 100.0, 100.0, 100.0, 0.0, INF, NAN, INF, NAN, 0.0, 0.0),
    "F": (100.0, 100.0, 100.0, 100.0, 100.0, 0.0, 0.0, 0.0, 0.0, None, 0.0),
}


def same(got, want) -> bool:
    if want is None or got is None:
        return got is None and want is None
    if math.isnan(want):
        return math.isnan(got)
    if math.isinf(want):
        return got == want
    return abs(got - want) < 5e-5


@pytest.mark.parametrize("rowwise", [False, True])
def test_scorecard(spark, golden, rowwise):
    card = {r["campaignid"]: tuple(r)[1:] for r in scoring.build_scorecard(spark, golden, rowwise=rowwise).collect()}
    assert set(card) == set(EXPECTED), "one row per metadata campaign; the orphan is left out"
    for campaign, want in EXPECTED.items():
        want = want[:4] + (want[10] if rowwise else want[4],) + want[5:10]
        got = card[campaign]
        assert all(same(g, w) for g, w in zip(got, want)), (campaign, got, want)


def test_stored_scorecard_replaces_previous(spark, golden, tmp_path):
    out = str(tmp_path / "card")
    first = scoring.quality_scorecard(spark, golden, out=out).count()
    again = scoring.quality_scorecard(spark, golden, out=out).count()
    assert first == again == len(EXPECTED)


def test_single_scores_include_orphan_campaign(spark, golden):
    rows = {r[0]: r[1] for r in scoring.metadata_matches_count(spark, golden).collect()}
    assert rows[None] == 0.0, "the orphan u99 forms the null campaign, unmatched in metadata"
    assert rows["A"] == 100.0


def test_single_carnivore_scores_leave_out_campaigns_without_carnivores(spark, golden):
    for score, column in ((scoring.count_less_length_large_bodied_carnivores, 7), (scoring.count_greater_length_large_bodied_carnivores, 8)):
        rows = {r[0]: r[1] for r in score(spark, golden).collect()}
        assert "C" not in rows and same(rows["A"], EXPECTED["A"][column])


def test_species_views(spark, golden):
    names = ["Pseudocaranx spp"]
    assert exploring.species_counts(spark, golden, names=names).count() == 7
    assert exploring.species_lengths(spark, golden, names=names).count() == 9
    markers = exploring.species_abundance_markers(spark, golden, names=names).collect()
    assert len(markers) == 6
    u1 = [m for m in markers if m["sample_url"] == "u1"][0]
    assert u1["radius"] == pytest.approx(0.4) and u1["label"] == "s1"


def test_histogram_bins(spark, golden):
    rows = exploring.species_length_histogram(spark, golden, names=["Pseudocaranx spp"]).orderBy("bin").collect()
    assert [r["bin"] for r in rows] == list(range(1, 21))
    width = rows[0]["upper"] - rows[0]["lower"]
    assert width == pytest.approx(42.1053, abs=1e-4)
    assert rows[0]["lower"] == pytest.approx(189.4737, abs=1e-4)
    counts = {r["bin"]: r["n"] for r in rows}
    assert counts[3] == 2
    assert all(counts[b] == 1 for b in (1, 2, 4, 8, 19, 20))
    assert sum(counts.values()) == 8


def test_zero_fill(spark, golden):
    filled = exploring.zero_filled_counts(spark, golden)
    assert filled.count() == 51
    assert filled.agg({"count": "sum"}).first()[0] == 46


def test_missing_genus_is_written_na(spark, golden):
    names = {r["scientific"] for r in exploring.scientific_names(spark, golden).collect()}
    assert "NA sp1" in names
