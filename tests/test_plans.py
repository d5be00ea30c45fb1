"""Plan shape: no Python in the hot path, filters and columns reach the scan, no cartesian joins."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from reefscore.plans import checking, exploring, modelling, scoring
from reefscore.sources import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorecard_plan_is_jvm_only(spark):
    plan = plan_of(scoring.build_scorecard(spark, data_dir("sf0.001"), materialize=False))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_synthesis_filter_reaches_the_scan(spark):
    plan = plan_of(read_table(spark, data_dir("sf0.001"), "length_records", "21"))
    assert "PushedFilters: [IsNotNull(synthesis_id), EqualTo(synthesis_id,21)]" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(checking.campaign_totals(spark, data_dir("sf0.001")))
    for unused in ("comment", "scientific_name", "location", "observer_count"):
        assert unused not in plan


def test_mismatch_rows_plan_has_no_nested_loop(spark):
    plan = plan_of(checking.count_length_mismatch_rows(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_in_exploring_jobs(spark):
    root = data_dir("sf0.001")
    for df in (
        exploring.length_frequency_all_species(spark, root),
        exploring.zero_filled_counts(spark, root),
        exploring.mean_abundance_with_zeros(spark, root),
    ):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan


def shuffles_of(spark, make, column: str) -> int:
    """How many shuffles of the planned query move ``column``; shared ones count once."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = make()._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return len(re.findall(rf"\n\(\d+\) Exchange\s*\nInput \[\d+\]: \[[^\n]*\b{column}#", text))


@pytest.mark.parametrize("job", [exploring.zero_filled_counts, exploring.zero_filled_lengths])
def test_zero_filling_broadcasts_no_samples(spark, job):
    df = job(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    sent = re.findall(r"BroadcastExchange\s*\nInput \[\d+\]: \[([^\n]*)\]", text)
    assert sent and not [columns for columns in sent if "sample_url" in columns]


def test_zero_filling_does_not_compare_all_taxa_with_each_other(spark):
    plan = plan_of(exploring.zero_filled_lengths(spark, data_dir("sf0.001")))
    assert "array_except" not in plan, "its work for each row grows with the taxa"


def test_scorecard_tallies_counts_beside_lengths_once(spark):
    for job in (scoring.build_scorecard, scoring.synthesis_score_summary):
        assert shuffles_of(spark, lambda: job(spark, data_dir("sf0.001")), "number_length") == 1


@pytest.fixture
def merge_joins(spark):
    """Tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lengths_meet_their_sample_where_they_are_summed(spark, merge_joins):
    job, root = scoring.length_greater_maximum_size, data_dir("sf0.001")
    assert shuffles_of(spark, lambda: job(spark, root), "n_numbered") == 0
    assert "REPARTITION_BY_NUM" in plan_of(job(spark, root)), "merged parts would take a task much more memory"


def test_counted_taxa_are_shuffled_by_sample_and_by_campaign_only(spark, merge_joins):
    job, root = modelling.species_accumulation_by_campaign, data_dir("sf0.001")
    assert shuffles_of(spark, lambda: job(spark, root), "genus") == 2
    assert "REPARTITION_BY_NUM" in plan_of(job(spark, root)), "merged parts would take a task much more memory"
