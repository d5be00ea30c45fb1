"""Versioned snapshots of a table: each version is a complete copy in ``version=<n>``.

A version counts only once Spark has written its ``_SUCCESS`` marker, so a write that stops
part-way is invisible and is simply written again.  Readers take the highest complete version.
Listing goes through the Hadoop file system of the session, so the folder may be on any shared
store the cluster can reach.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefscore.sources.workspace import job_dir

# The source files that a state was built from, and the version of this list since when it is kept.
SOURCE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("since", T.IntegerType()),
    ]
)


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing file (not a folder)."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Version numbers under ``folder`` whose write finished, in ascending order."""
    fs, root, jvm = _fs(spark, folder)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("version="):
            continue
        try:
            n = int(name.split("=", 1)[1])
        except ValueError:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(n)
    return sorted(versions)


def version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/version={version}"


def read_version(
    spark: SparkSession, folder: str, schema: T.StructType, below: int | None = None
) -> tuple[int | None, DataFrame | None]:
    """The highest complete version (optionally below ``below``) and its rows."""
    versions = [v for v in complete_versions(spark, folder) if below is None or v < below]
    if not versions:
        return None, None
    v = versions[-1]
    return v, spark.read.schema(schema).parquet(version_path(folder, v))


def write_version(df: DataFrame, folder: str, version: int) -> str:
    """Write one complete version, replacing a partial earlier attempt at the same number."""
    path = version_path(folder, version)
    df.write.mode("overwrite").parquet(path)
    return path


def source_name(paths: list[str]) -> str:
    """A short name for a set of source paths, the same whatever they hold."""
    return hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def state_dir(spark: SparkSession, job: str, paths: list[str]) -> str:
    """Where ``job`` keeps its state between runs over the files at ``paths``.

    New files continue from the earlier state.  Once a file seen by an earlier run has changed or
    gone, that state no longer fits the source, and the job starts afresh in another folder.
    """
    base = job_dir(spark, job, source_name(paths))
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    files = found.select("path", "length", "modificationTime")
    version, seen = read_version(spark, f"{base}/files", SOURCE_FILES)
    version = (version or 0) + 1
    since = seen.agg(F.max("since")).first()[0] if seen is not None else None
    if since is None or not seen.join(files, files.columns, "left_anti").isEmpty():
        since = version
    write_version(files.withColumn("since", F.lit(since)), f"{base}/files", version)
    return f"{base}/since={since}"
