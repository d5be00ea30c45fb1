"""Land upload files from a stream into tables partitioned by synthesis, exactly once.

The file sink records each committed micro-batch in its own log next to the data, and the
query's checkpoint records what the source has handed over, so a restart neither repeats nor
loses a row.  Readers of the landed folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefscore.sources import SCHEMAS, table_path
from reefscore.sources.snapshots import is_file, state_dir


def stream_reader(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    """A streaming Parquet reader over ``source`` and the path to load.

    ``source`` is normally a landing folder that upload files arrive in.  When it names a single
    file, the stream watches the file's folder and takes only files of that name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name), folder
    return reader, source


def land_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Append every row of the upload files at ``source`` to ``target``, once.

    Runs until all files present have been processed (``availableNow``); run again later, it
    picks up only new files.  The landed table is partitioned by ``synthesis_id`` with the
    source's columns and types.
    """
    reader, path = stream_reader(spark, source, schema, max_files_per_trigger)
    query = (
        reader.parquet(path)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("synthesis_id")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return target


def _land(spark: SparkSession, root: str, name: str, out: str | None) -> DataFrame:
    """Land what is new in one table's uploads and return all rows landed so far."""
    source = table_path(root, name)
    base = out or state_dir(spark, f"landed/{name}", [source])
    target = land_stream(spark, source, SCHEMAS[name], f"{base}/{name}", f"{base}/_checkpoints/{name}")
    return read_landed(spark, target, name)


def read_landed(spark: SparkSession, target: str, name: str) -> DataFrame:
    landed = spark.read.schema(SCHEMAS[name]).parquet(target)
    return landed.select(*SCHEMAS[name].fieldNames())


def streaming_count_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land count uploads as they arrive; report rows, samples and MaxN per synthesis."""
    landed = _land(spark, root, "count_records", out)
    return landed.groupBy("synthesis_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sample_url").alias("samples"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_count"),
    )


def streaming_length_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land length uploads as they arrive; report rows, samples and fish per synthesis."""
    landed = _land(spark, root, "length_records", out)
    return landed.groupBy("synthesis_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sample_url").alias("samples"),
        F.coalesce(F.sum("number"), F.lit(0)).alias("fish"),
    )


# Jobs of this module that can be run by name.
JOB_NAMES = (
    "streaming_count_ingest",
    "streaming_length_ingest",
)
