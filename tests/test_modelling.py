"""Fitting models and curating taxa, against direct calculation on small invented data."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from conftest import data_dir

from reefscore.operators.curation import suggest_taxa
from reefscore.operators.modelling import expected_taxa, fit_poisson
from reefscore.plans.curating import publish_checked_synthesis
from reefscore.plans.modelling import protection_effect_model
from reefscore.sources import read_table


def test_poisson_regression_recovers_its_terms(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack((rng.integers(0, 2, 3000), rng.normal(500, 40, 3000)))
    y = rng.poisson(np.exp(1 + 0.5 * x[:, 0] - 0.004 * x[:, 1] + 2))
    rows = spark.createDataFrame([(int(c), int(a), float(b)) for c, (a, b) in zip(y, x)], "fish long, kept int, depth double")
    found = {r.term: r for r in fit_poisson(rows, "fish", ["kept", "depth"]).collect()}
    full = np.column_stack((np.ones(3000), x))
    beta = np.array([found[t].estimate for t in ("intercept", "kept", "depth")])
    mu = np.exp(full @ beta)
    assert np.allclose(full.T @ (y - mu) / (full.T @ mu), 0, atol=1e-9)
    variance = np.linalg.inv(full.T @ (full * mu[:, None])) * ((y - mu) ** 2 / mu).sum() / (3000 - 3)
    assert [found[t].std_error for t in ("intercept", "kept", "depth")] == pytest.approx(np.sqrt(np.diag(variance)))
    assert found["kept"].ratio == pytest.approx(np.exp(beta[1])) and abs(beta[1] - 0.5) < 0.1 and found["kept"].samples == 3000


@pytest.mark.parametrize("rows", [
    [],
    [(3, 1, 2.0)],
    [(0, k % 2, float(k)) for k in range(20)],  # no fish at all
    [(k % 2 * 5, k % 2, float(k % 7)) for k in range(40)],  # fish only in kept places: the ratio has no bound
    [(k, 1, float(k)) for k in range(20)],  # nothing to compare with
    [(k, k % 2, 2.0 * (k % 2)) for k in range(20)],  # both terms say the same
])
def test_no_single_maximum_gives_nulls(spark, rows):
    found = fit_poisson(spark.createDataFrame(rows, "fish long, kept int, depth double"), "fish", ["kept", "depth"]).collect()
    assert len(found) == 3 and all((r.estimate, r.ratio, r.std_error, r.samples) == (None, None, None, len(rows)) for r in found)


def test_protection_model_runs_on_dirty_tables(spark):
    found = protection_effect_model(spark, data_dir("odd")).collect()
    assert len(found) == 6 and all(r.samples > 100 and r.std_error > 0 for r in found)


def test_expected_taxa_equal_enumeration(spark):
    # Made-up samples: c1 has five, c2 none with fish, the null campaign one.
    samples = [("c1", f"s{i}") for i in range(5)] + [("c2", "s8"), ("c2", "s9"), (None, "s7")]
    seen = {"c1": {"a": {"s0", "s1", "s4"}, "b": {"s2"}, None: {"s0", "s1", "s2", "s3", "s4"}}, "c2": {}, None: {"a": {"s7"}}}
    present = [(c, s, "F", "G", t) for c, taxa in seen.items() for t, found in taxa.items() for s in found]
    curve = expected_taxa(
        spark.createDataFrame(samples, "campaignid string, sample_url string"),
        spark.createDataFrame(present, "campaignid string, sample_url string, family string, genus string, species string"),
        ["campaignid"],
    )
    got = {(r.campaignid, r.samples): r.expected_taxa for r in curve.collect()}
    for campaign, taxa in seen.items():
        own = [s for c, s in samples if c == campaign]
        for k in range(1, len(own) + 1):
            chosen = [sum(bool(found & set(some)) for found in taxa.values()) for some in itertools.combinations(own, k)]
            assert got.pop((campaign, k)) == pytest.approx(sum(chosen) / len(chosen), abs=1e-12)
    assert not got


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    rng = random.Random(5)
    name = lambda n: "".join(rng.choices("abcé", k=n))
    listed = [("F" + name(1), name(rng.randint(0, 9)).capitalize(), name(rng.randint(1, 9))) for _ in range(80)] + [("F", None, "spp")]
    taxa = [("X", name(rng.randint(0, 12)), name(rng.randint(0, 12)), 1) for _ in range(60)]
    taxa += [(f, f" {g}  ".upper(), s, 2) for f, g, s in listed[:9]] + [("X", None, "spp", 3), ("X", "", " ", 4), ("X", "z" * 40, "z", 5)]
    plain = lambda g, s: " ".join(f"{g} {s}".lower().split())
    schema = "family string, genus string, species string"
    found = suggest_taxa(spark.createDataFrame(taxa, schema + ", rows long"), spark.createDataFrame(listed, schema)).collect()
    assert len(found) == len(taxa)
    for r in found:
        if r.genus is None:
            assert (r.suggested_family, r.distance, r.candidates) == (None, None, 0)
            continue
        far = {t: edits(plain(r.genus, r.species), plain(*t[1:])) for t in set(listed) if t[1] is not None}
        best = sorted(t for t, d in far.items() if d == min(far.values()))
        assert (r.distance, r.candidates) == (min(far.values()), len(best))
        assert (r.suggested_family, r.suggested_genus, r.suggested_species) == best[0]


def test_published_tables_hold_every_row_once(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path / "checked")
    for _ in range(2):
        report = publish_checked_synthesis(spark, root, out=out).collect()
        for name in ("sample_metadata", "count_records", "length_records"):
            source = read_table(spark, root, name, "21")
            kept, aside = read_table(spark, f"{out}/kept", name), spark.read.parquet(f"{out}/set_aside/{name}.parquet")
            both = kept.unionByName(aside.drop("verdict"))
            assert both.exceptAll(source).isEmpty() and source.exceptAll(both).isEmpty()
            assert {r.verdict: r.rows for r in report if r.table_name == name} == {"kept": kept.count(), **{r[0]: r[1] for r in aside.groupBy("verdict").count().collect()}}


def test_accumulation_curve_is_written_out_last(spark):
    samples = spark.createDataFrame([("A", f"u{i}") for i in range(4)], "campaignid string, sample_url string")
    present = spark.createDataFrame([("A", "u0", "F", "G", "s")], "campaignid string, sample_url string, family string, genus string, species string")
    plan = expected_taxa(samples, present, ["campaignid"])._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan, "no shuffle or sort holds a row per sample and frequency"
