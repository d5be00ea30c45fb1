"""Validate metadata uploads as they stream in, a correction replacing its earlier upload.

Rows are labelled 'passed' or 'failed' in the JVM as they arrive.  A stateful operator keyed by
``sample_url`` keeps, in Spark's checkpointed state store, the upload time, campaign and label
of each sample's latest upload.  When a later upload of a sample arrives it emits two deltas:
minus one for the label and campaign it replaces, plus one for the new ones; an upload older
than the one held changes nothing, so arrival order does not matter.  Each micro-batch adds its
deltas to the per-campaign counts and stores them as the version named after the batch, so a
batch replayed after a failure rewrites its own version and nothing is counted twice.  The work
per batch grows with the batch and the number of campaigns, not with the archive.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reefscore.operators.survey import validate_metadata
from reefscore.sources import table_path
from reefscore.sources.schemas import SAMPLE_METADATA
from reefscore.sources.snapshots import complete_versions, read_version, state_dir, version_path, write_version

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("campaignid", T.StringType()),
        T.StructField("metadata_score", T.StringType()),
        T.StructField("delta", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("uploaded_at", T.LongType()),
        T.StructField("campaignid", T.StringType()),
        T.StructField("metadata_score", T.StringType()),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("campaignid", T.StringType()),
        T.StructField("failed", T.LongType()),
        T.StructField("passed", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


def latest_upload_deltas():
    """The per-sample state function: count changes caused by a batch's uploads of a sample.

    Built as a closure that uses only pandas, so Spark ships it to the Python workers by value
    and they need nothing from this library installed.
    """

    def deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        import pandas

        newest = None
        for pdf in batches:
            row = pdf.loc[pdf["uploaded_at"].idxmax()]
            if newest is None or row["uploaded_at"] > newest["uploaded_at"]:
                newest = row
        out = []
        if state.exists:
            held_at, held_campaign, held_label = state.get
            if newest["uploaded_at"] <= held_at:
                return
            out.append((held_campaign, held_label, -1))
        campaign = newest["campaignid"]
        if campaign is not None and not isinstance(campaign, str) and pandas.isna(campaign):
            campaign = None
        label = newest["metadata_score"]
        out.append((campaign, label, 1))
        state.update((int(newest["uploaded_at"]), campaign, label))
        yield pandas.DataFrame(out, columns=["campaignid", "metadata_score", "delta"])

    return deltas


def apply_deltas(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Counts after adding a batch's deltas; campaigns left without samples drop out."""
    change = deltas.groupBy("campaignid").agg(
        F.sum(F.when(F.col("metadata_score") == "failed", F.col("delta")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("metadata_score") == "passed", F.col("delta")).otherwise(0)).alias("passed"),
    )
    if previous is not None:
        change = change.unionByName(previous.select("campaignid", "failed", "passed"))
    counts = change.groupBy("campaignid").agg(
        F.sum("failed").cast("bigint").alias("failed"), F.sum("passed").cast("bigint").alias("passed")
    )
    return counts.withColumn("total", F.col("failed") + F.col("passed")).where(F.col("total") > 0)


def streaming_metadata_validation(
    spark: SparkSession,
    root: str,
    synth: str = "21",
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-campaign pass and fail counts of one synthesis's current metadata."""
    from reefscore.streaming.ingest import stream_reader

    base = out or state_dir(spark, f"metadata_validation/synthesis_id={synth}", [table_path(root, "sample_metadata")])
    counts, checkpoint = f"{base}/counts", f"{base}/_checkpoint"
    reader, path = stream_reader(spark, table_path(root, "sample_metadata"), SAMPLE_METADATA, max_files_per_trigger)
    uploads = reader.parquet(path).where(F.col("synthesis_id") == F.lit(synth))
    labelled = validate_metadata(uploads).select(
        "sample_url", F.unix_micros("uploaded_at").alias("uploaded_at"), "campaignid", "metadata_score"
    )
    deltas = labelled.groupBy("sample_url").applyInPandasWithState(
        latest_upload_deltas(), DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        _, previous = read_version(spark, counts, COUNTS_SCHEMA, below=version)
        write_version(apply_deltas(previous, batch), counts, version)

    query = (
        deltas.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    versions = complete_versions(spark, counts)
    if not versions:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(version_path(counts, versions[-1]))


# Jobs of this module that can be run by name.
JOB_NAMES = ("streaming_metadata_validation",)
