"""Reading and writing the survey archive tables.

Each table lives at ``<root>/<name>.parquet``: either one landed file, or a folder partitioned
by ``synthesis_id`` once a synthesis has been staged.  Both read the same way, and a filter on
``synthesis_id`` prunes partitions of a staged folder and row groups of a landed file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefscore.sources.schemas import SCHEMAS, SURVEY_TABLES


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared column types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"{field.name} is missing")
            continue
        got = found_types[field.name]
        if got == field.dataType:
            continue
        # A staged partition column is discovered from folder names and may look numeric.
        if field.name == "synthesis_id" and isinstance(got, (T.IntegerType, T.LongType)):
            continue
        problems.append(f"{field.name} is {got.simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))


# Paths whose stored schema has been checked in this process.
_CHECKED: set[tuple[str, str]] = set()


def read_table(
    spark: SparkSession, root: str, name: str, synth: str | None = None, check: bool = True
) -> DataFrame:
    """Read one archive table with its declared schema, optionally limited to one synthesis.

    With ``check`` the stored column types are compared with the declared ones first (a footer
    read, once per path and process), and a mismatch raises :class:`SchemaMismatchError`; a
    column whose stored type changes later still fails when Spark reads it.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if check and (path, name) not in _CHECKED:
        _check_schema(spark.read.parquet(path).schema, declared, path)
        _CHECKED.add((path, name))
    df = spark.read.schema(declared).parquet(path)
    if synth is not None and "synthesis_id" in df.columns:
        df = df.where(F.col("synthesis_id") == F.lit(str(synth)))
    return df


def latest_uploads(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The current metadata: per ``sample_url``, the upload with the greatest ``uploaded_at``.

    Uploads equal in ``sample_url`` and ``uploaded_at`` are copies, so any of them will do.
    This is one aggregation with a map-side partial step, so a sample uploaded many times
    never gathers all its copies in one task.  Each column is aggregated by itself, so those a
    job does not use are never read.
    """
    keys = [*by, "sample_url"]
    others = [c for c in metadata.columns if c not in keys]
    latest = [F.max_by(c, "uploaded_at").alias(c) for c in others]
    return metadata.groupBy(*keys).agg(*latest).select(*metadata.columns)


@dataclass
class Synthesis:
    """The inputs of one synthesis: raw uploads, current metadata and the life-history table."""

    metadata_uploads: DataFrame
    metadata: DataFrame
    count: DataFrame
    length: DataFrame
    life_history: DataFrame | None


def load_inputs(
    spark: SparkSession, root: str, synth: str | None = "21", life_history: bool = True
) -> Synthesis:
    """Read the three survey tables for one synthesis (all of them with ``synth=None``)."""
    uploads = read_table(spark, root, "sample_metadata", synth)
    return Synthesis(
        metadata_uploads=uploads,
        metadata=latest_uploads(uploads),
        count=read_table(spark, root, "count_records", synth),
        length=read_table(spark, root, "length_records", synth),
        life_history=read_table(spark, root, "life_history") if life_history else None,
    )


def stage_synthesis(spark: SparkSession, source_root: str, stage_root: str, synth: str) -> None:
    """Land one synthesis's three survey tables under ``stage_root``, partitioned by synthesis.

    Only the folder ``synthesis_id=<synth>`` is replaced, also when the source has no rows left for
    it.  Other syntheses stay as they were, and a rerun after a stop part-way leaves the same content.
    """
    for name in SURVEY_TABLES:
        df = read_table(spark, source_root, name, synth).drop("synthesis_id")
        df.write.mode("overwrite").parquet(f"{table_path(stage_root, name)}/synthesis_id={synth}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store a result, replacing the previous copy (whole table or the partitions written)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
