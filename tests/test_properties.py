"""Laws the jobs must keep: zero filling, histogram totals, score ranges, partition independence."""

from __future__ import annotations

import math

from conftest import data_dir
from pyspark.sql import functions as F

from reefscore.operators.explore import fill_zeros
from reefscore.operators.survey import TAXON
from reefscore.plans import exploring, scoring
from reefscore.sources import latest_uploads, read_table


def test_zero_fill_laws(spark):
    root = data_dir("odd")
    count = read_table(spark, root, "count_records", "21").select("sample_url", *TAXON, "count")
    samples = latest_uploads(read_table(spark, root, "sample_metadata", "21"))
    filled = fill_zeros(count, samples, "count")
    total = F.sum("count")
    assert filled.agg(total).first()[0] == count.agg(total).first()[0]
    n_samples = samples.count()
    n_taxa = count.select(*TAXON).distinct().count()
    pairs = filled.join(samples.select("sample_url"), "sample_url", "left_semi").select("sample_url", *TAXON).distinct()
    assert pairs.count() == n_samples * n_taxa, "every sample has every taxon"
    assert fill_zeros(filled, samples, "count").count() == filled.count(), "filling again adds nothing"


def test_histograms_count_every_finite_length(spark):
    root = data_dir("odd")
    hist = exploring.length_frequency_all_species(spark, root)
    per_taxon = hist.groupBy(*TAXON).agg(F.sum("n").alias("n"))
    lengths = read_table(spark, root, "length_records", "21").where(
        F.col("length_mm").isNotNull() & ~F.isnan("length_mm")
    )
    want = lengths.groupBy(*TAXON).agg(F.count(F.lit(1)).alias("n"))
    got = {tuple(r[:3]): r[3] for r in per_taxon.collect()}
    assert got == {tuple(r[:3]): r[3] for r in want.collect()}
    bins = hist.groupBy(*TAXON).agg(F.max("bin").alias("b")).select("b").distinct().collect()
    assert {r[0] for r in bins} <= {1, 20}


def test_rate_scores_lie_between_0_and_100(spark):
    card = scoring.build_scorecard(spark, data_dir("sf0.01")).collect()
    for row in card:
        for name in ("metadata_format", "metadata_matches_count", "metadata_matches_length", "count_matches_schema"):
            v = row[name]
            assert v is None or math.isnan(v) or 0.0 <= v <= 100.0


def test_partitioning_does_not_change_the_scorecard(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = scoring.build_scorecard(spark, root, materialize=False).collect()
            results.append(sorted((tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows), key=repr))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
