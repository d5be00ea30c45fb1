"""Keep a synthesis's scorecard current while metadata, count and length uploads stream in.

Each of the three upload streams lands its micro-batches in a table of its own, one folder per
batch written with overwrite, so a replayed batch replaces itself.  After every batch the
scorecard is recomputed from everything landed so far and stored as a new version; score 5 tests
counts against a value set of the whole synthesis, so a full recomputation of the one synthesis
is what keeps it exact.  No row is dropped for arriving late: lateness changes nothing in the
scores, and a metadata correction replaces its earlier upload through the latest-wins rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.operators.scorecard import scorecard
from reefscore.sources import SCHEMAS, SCORE_COLUMNS, SURVEY_TABLES, latest_uploads, read_table, table_path
from reefscore.sources.snapshots import complete_versions, state_dir, version_path, write_version


def _landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    versions = complete_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    paths = [version_path(folder, v) for v in versions]
    return spark.read.schema(schema).parquet(*paths)


def streaming_scorecard(
    spark: SparkSession,
    root: str,
    synth: str = "21",
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the three survey uploads of ``synth`` and return the maintained scorecard."""
    from reefscore.streaming.ingest import stream_reader

    base = out or state_dir(
        spark, f"streaming_scorecard/synthesis_id={synth}", [table_path(root, name) for name in (*SURVEY_TABLES, "life_history")]
    )
    life_history = read_table(spark, root, "life_history")
    card_folder = f"{base}/scorecard"
    state = {"version": max(complete_versions(spark, card_folder), default=0)}

    def refresh() -> None:
        metadata = latest_uploads(_landed(spark, f"{base}/sample_metadata", "sample_metadata"))
        card = scorecard(
            metadata,
            _landed(spark, f"{base}/count_records", "count_records"),
            _landed(spark, f"{base}/length_records", "length_records"),
            life_history,
        )
        state["version"] += 1
        write_version(card, card_folder, state["version"])

    for name in ("sample_metadata", "count_records", "length_records"):
        folder = f"{base}/{name}"
        reader, path = stream_reader(spark, table_path(root, name), SCHEMAS[name], max_files_per_trigger)
        stream = reader.parquet(path).where(F.col("synthesis_id") == F.lit(synth))

        def land(batch: DataFrame, batch_id: int, folder: str = folder) -> None:
            write_version(batch, folder, batch_id)
            refresh()

        query = (
            stream.writeStream.foreachBatch(land)
            .option("checkpointLocation", f"{base}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if not complete_versions(spark, card_folder):
        refresh()
    latest = complete_versions(spark, card_folder)[-1]
    return spark.read.parquet(version_path(card_folder, latest)).select("campaignid", *SCORE_COLUMNS)


# Jobs of this module that can be run by name.
JOB_NAMES = (
    "streaming_scorecard",
)
