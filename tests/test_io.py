"""Staging, declared-schema reads and the latest-wins metadata table."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir, golden_rows, write_tables
from pyspark.sql import functions as F

from reefscore.plans import staging
from reefscore.plans.scoring import scorecard_all_syntheses
from reefscore.sources import SchemaMismatchError, latest_uploads, read_table, stage_synthesis
from reefscore.sources.schemas import SAMPLE_METADATA


def test_restaging_replaces_only_its_synthesis(spark, tmp_path):
    root, stage = data_dir("odd"), str(tmp_path / "stage")
    stage_synthesis(spark, root, stage, "21")
    stage_synthesis(spark, root, stage, "42")
    stage_synthesis(spark, root, stage, "21")
    for name in ("sample_metadata", "count_records", "length_records"):
        staged = read_table(spark, stage, name)
        source = read_table(spark, root, name)
        for synth in ("21", "42"):
            want = source.where(F.col("synthesis_id") == synth).drop("synthesis_id")
            got = staged.where(F.col("synthesis_id") == synth).drop("synthesis_id")
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_staged_read_prunes_partitions(spark, tmp_path):
    stage = str(tmp_path / "stage")
    stage_synthesis(spark, data_dir("odd"), stage, "21")
    plan = read_table(spark, stage, "count_records", "21")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(synthesis_id" in plan


def test_schema_mismatch_is_an_error(spark, tmp_path):
    # A made-up count table whose count column was stored as text.
    bad = spark.createDataFrame([("u1", "F", "G", "s", "3", "21", dt.datetime(2024, 1, 1))],
                                "sample_url string, family string, genus string, species string, count string, "
                                "synthesis_id string, uploaded_at timestamp")
    bad.write.parquet(str(tmp_path / "count_records.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, str(tmp_path), "count_records")


def test_upsert_is_order_free_and_idempotent(spark, tmp_path):
    uploads = read_table(spark, data_dir("odd"), "sample_metadata")
    want = latest_uploads(uploads)
    one = str(tmp_path / "one")
    staging.upsert_latest(spark, uploads, one)
    path = staging.upsert_latest(spark, uploads, one)
    first = spark.read.schema(SAMPLE_METADATA).parquet(path)
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    # Newest uploads first, in two batches: an older upload never replaces a newer one.
    cut = uploads.agg(F.percentile_approx("uploaded_at", 0.5)).first()[0]
    two = str(tmp_path / "two")
    staging.upsert_latest(spark, uploads.where(F.col("uploaded_at") >= cut), two)
    path = staging.upsert_latest(spark, uploads.where(F.col("uploaded_at") < cut), two)
    second = spark.read.schema(SAMPLE_METADATA).parquet(path)
    assert second.exceptAll(want).count() == 0 and want.exceptAll(second).count() == 0


def test_rewritten_tables_start_from_fresh_state(spark, tmp_path):
    root = tmp_path / "tables"
    uploads = read_table(spark, data_dir("odd"), "sample_metadata")
    uploads.write.parquet(str(root / "sample_metadata.parquet"))
    first = staging.metadata_upsert_latest(spark, str(root))
    assert first.count() == latest_uploads(uploads).count()
    # The same folder rewritten with only one synthesis: earlier samples must not linger.
    only = uploads.where(F.col("synthesis_id") == "42")
    only.write.mode("overwrite").parquet(str(root / "sample_metadata.parquet"))
    second = staging.metadata_upsert_latest(spark, str(root))
    want = latest_uploads(only)
    assert second.exceptAll(want).count() == 0 and want.exceptAll(second).count() == 0


def test_restaging_an_emptied_synthesis_removes_its_rows(spark, golden, tmp_path):
    stage = str(tmp_path / "stage")
    stage_synthesis(spark, golden, stage, "21")
    empty = write_tables(spark, tmp_path / "source", {name: [] for name in golden_rows()})
    stage_synthesis(spark, empty, stage, "21")
    assert read_table(spark, stage, "count_records", "21").count() == 0


def test_scorecard_of_all_syntheses_holds_only_current_ones(spark, golden, tmp_path):
    out = str(tmp_path / "cards")
    assert scorecard_all_syntheses(spark, golden, out).count() > 0
    empty = write_tables(spark, tmp_path / "source", {name: [] for name in golden_rows()})
    assert scorecard_all_syntheses(spark, empty, out).count() == 0
