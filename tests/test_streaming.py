"""Streaming jobs: exactly-once landing across restarts, and results equal to the batch jobs."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from reefscore.plans import checking, scoring
from reefscore.sources import read_table
from reefscore.sources.schemas import COUNT_RECORDS
from reefscore.streaming import ingest, metadata_stream, scorecard_stream, species_totals


def split_source(spark, root, tmp_path, names, pieces=4, newest_first=False):
    """Copy tables into a landing folder as several files, so streams see several batches."""
    for name in names:
        df = read_table(spark, root, name).withColumn("__piece", F.abs(F.xxhash64("sample_url")) % pieces)
        order = range(pieces - 1, -1, -1) if newest_first else range(pieces)
        for i in order:
            part = df.where(F.col("__piece") == i).drop("__piece")
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / "src" / f"{name}.parquet"))
    return str(tmp_path / "src")


def key(row):
    return tuple("nan" if isinstance(x, float) and x != x else x for x in row)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_is_exactly_once_across_restarts(spark, tmp_path):
    root = data_dir("odd")
    src = split_source(spark, root, tmp_path, ["count_records"])
    target, checkpoint = str(tmp_path / "landed"), str(tmp_path / "chk")
    for _ in range(2):
        ingest.land_stream(spark, f"{src}/count_records.parquet", COUNT_RECORDS, target, checkpoint, 1)
        landed = ingest.read_landed(spark, target, "count_records")
        assert same_rows(landed, read_table(spark, root, "count_records"))


def test_default_state_continues_when_a_file_arrives(spark, tmp_path):
    uploads = read_table(spark, data_dir("odd"), "count_records").withColumn("__piece", F.abs(F.xxhash64("sample_url")) % 2)
    folder = str(tmp_path / "count_records.parquet")
    states = []
    for piece in (0, 1):
        uploads.where(F.col("__piece") == piece).drop("__piece").coalesce(1).write.mode("append").parquet(folder)
        totals = ingest.streaming_count_ingest(spark, str(tmp_path))
        states.append({f.split("/synthesis_id=")[0] for f in totals.inputFiles()})
    assert states[0] == states[1], "the second run adds to what the first has landed"
    want = {r[0]: r[1] for r in read_table(spark, data_dir("odd"), "count_records").groupBy("synthesis_id").count().collect()}
    assert {r["synthesis_id"]: r["rows"] for r in totals.collect()} == want
    uploads.where("__piece = 0").drop("__piece").write.mode("overwrite").parquet(folder)
    assert sum(r["rows"] for r in ingest.streaming_count_ingest(spark, str(tmp_path)).collect()) == uploads.where("__piece = 0").count()


def test_species_totals_match_batch(spark, tmp_path):
    root = data_dir("odd")
    src = split_source(spark, root, tmp_path, ["count_records"])
    got = species_totals.streaming_species_totals(spark, src, out=str(tmp_path / "out"), max_files_per_trigger=1)
    want = species_totals.running_species_totals(read_table(spark, root, "count_records"))
    assert same_rows(got, want)


def test_metadata_validation_latest_upload_wins(spark, tmp_path):
    root = data_dir("odd")
    src = split_source(spark, root, tmp_path, ["sample_metadata"], newest_first=True)
    got = metadata_stream.streaming_metadata_validation(spark, src, out=str(tmp_path / "out"), max_files_per_trigger=1)
    assert same_rows(got, checking.campaign_metadata_pass_fail(spark, root))


def test_streamed_scorecard_equals_batch(spark, tmp_path):
    root = data_dir("odd")
    src = split_source(spark, root, tmp_path, ["sample_metadata", "count_records", "length_records"], pieces=2)
    read_table(spark, root, "life_history").write.parquet(f"{src}/life_history.parquet")
    got = scorecard_stream.streaming_scorecard(spark, src, out=str(tmp_path / "out"), max_files_per_trigger=1)
    want = scoring.build_scorecard(spark, root)
    assert sorted(map(key, got.collect()), key=repr) == sorted(map(key, want.collect()), key=repr)


def test_metadata_validation_resumes_from_checkpoint(spark, tmp_path):
    root = data_dir("odd")
    uploads = read_table(spark, root, "sample_metadata").withColumn("__piece", F.abs(F.xxhash64("sample_url")) % 2)
    src = tmp_path / "src" / "sample_metadata.parquet"
    out = str(tmp_path / "out")
    newer_first = uploads.orderBy(F.desc("uploaded_at"))
    for piece in (0, 1):
        newer_first.where(F.col("__piece") == piece).drop("__piece").coalesce(1).write.mode("append").parquet(str(src))
        got = metadata_stream.streaming_metadata_validation(spark, str(tmp_path / "src"), out=out)
    again = metadata_stream.streaming_metadata_validation(spark, str(tmp_path / "src"), out=out)
    want = checking.campaign_metadata_pass_fail(spark, root)
    assert same_rows(got, want) and same_rows(again, want)
