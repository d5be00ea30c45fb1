"""Jobs that land, load and merge survey uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.sources import SURVEY_TABLES, job_dir, latest_uploads, read_table, stage_synthesis as stage
from reefscore.sources.schemas import SAMPLE_METADATA
from reefscore.sources.snapshots import read_version, source_name, state_dir, write_version
from reefscore.sources.tables import table_path

DEFAULT_SYNTHESIS = "21"

def stage_synthesis(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, stage_root: str | None = None
) -> DataFrame:
    """Land one synthesis's uploads as tables partitioned by synthesis, then report them.

    Only the synthesis's own partition is replaced, in ``stage_root`` or else in a folder named
    after ``root``.  The returned rows are read back from the
    staged tables, with partition pruning, after the write.
    """
    target = stage_root or job_dir(spark, "staged", source_name([root]))
    stage(spark, root, target, synth)
    parts = []
    for name in SURVEY_TABLES:
        staged = read_table(spark, target, name, synth)
        parts.append(
            staged.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(str(synth)).alias("synthesis_id"), "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_synthesis(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Read one synthesis with declared schemas and report rows, samples and campaigns per table.

    A stored column whose type differs from the declared one raises before any row is read.
    Facts take their campaign from the latest metadata upload of their sample.
    """
    uploads = read_table(spark, root, "sample_metadata", synth)
    keys = latest_uploads(uploads).select(F.col("sample_url").alias("__url"), "campaignid")
    parts = [
        uploads.agg(
            F.lit("sample_metadata").alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("sample_url").alias("samples"),
            F.count_distinct("campaignid").alias("campaigns"),
        )
    ]
    for name in ("count_records", "length_records"):
        fact = read_table(spark, root, name, synth).select("sample_url")
        keyed = fact.join(keys, fact["sample_url"] == keys["__url"], "left")
        parts.append(
            keyed.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("sample_url").alias("samples"),
                F.count_distinct("campaignid").alias("campaigns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_latest(spark: SparkSession, uploads: DataFrame, table: str, version: int | None = None) -> str:
    """Merge metadata uploads into the current-metadata table at ``table``.

    The current table holds one row per ``sample_url``: the upload with the greatest
    ``uploaded_at``.  The previous complete version and the new uploads are merged with the same
    latest-wins aggregation and written as the next version, so uploads may arrive in any order
    or batching, and replaying a batch changes nothing.  Returns the new version's path.
    """
    previous_version, previous = read_version(spark, table, SAMPLE_METADATA, below=version)
    rows = uploads.select(*SAMPLE_METADATA.fieldNames())
    if previous is not None:
        rows = previous.unionByName(rows)
    target = version if version is not None else (previous_version or 0) + 1
    return write_version(latest_uploads(rows), table, target)


def metadata_upsert_latest(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge every metadata upload into the current table and return the stored table."""
    target = table or state_dir(spark, "current_metadata", [table_path(root, "sample_metadata")])
    path = upsert_latest(spark, read_table(spark, root, "sample_metadata"), target)
    return spark.read.schema(SAMPLE_METADATA).parquet(path)


# Jobs of this module that can be run by name.
JOB_NAMES = (
    "stage_synthesis",
    "load_synthesis",
    "metadata_upsert_latest",
)
