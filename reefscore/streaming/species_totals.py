"""Running totals of count rows and MaxN per synthesis and taxon over a stream of uploads.

A streaming aggregation keeps the totals in Spark's checkpointed state store, so a restart
resumes from the last committed batch without counting a row twice.  Each batch writes the
complete, small result as the version named after the batch, so rewriting a batch after a
failure replaces its own version and readers take the highest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.operators.survey import TAXON
from reefscore.sources import table_path
from reefscore.sources.schemas import COUNT_RECORDS
from reefscore.sources.snapshots import complete_versions, state_dir, version_path, write_version


def running_species_totals(uploads: DataFrame) -> DataFrame:
    """Count rows and summed MaxN per synthesis and taxon (null taxon parts are groups)."""
    return uploads.groupBy("synthesis_id", *TAXON).agg(
        F.count(F.lit(1)).alias("count_rows"), F.sum("count").alias("__sum")
    ).select("synthesis_id", *TAXON, "count_rows", F.coalesce(F.col("__sum"), F.lit(0)).alias("total_count"))


def streaming_species_totals(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain the totals from the count upload files under ``root`` and return the latest."""
    base = out or state_dir(spark, "species_totals", [table_path(root, "count_records")])
    table, checkpoint = f"{base}/totals", f"{base}/_checkpoint"
    from reefscore.streaming.ingest import stream_reader

    source = table_path(root, "count_records")
    reader, path = stream_reader(spark, source, COUNT_RECORDS, max_files_per_trigger)
    totals = running_species_totals(reader.parquet(path))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table, batch_id + 1)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    versions = complete_versions(spark, table)
    return spark.read.parquet(version_path(table, versions[-1]))


# Jobs of this module that can be run by name.
JOB_NAMES = (
    "streaming_species_totals",
)
