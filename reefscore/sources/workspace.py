"""Where jobs keep what they write: staged tables, scorecards, stream checkpoints.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
session running in local mode without that setting gets a private folder of its own, since
there the local disk is the only disk.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"

#: Makes Spark delete a query's shuffle files as soon as the query has ended.
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folders that this session's intermediate results are stored in.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CONF_KEY, None)
    if value:
        return value
    try:
        sc = spark.sparkContext
    except Exception:
        return None
    value = sc.getConf().get(_CONF_KEY, None)
    if value:
        return value
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder for this session's jobs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When it is unset
    and the session runs in local mode, a fresh folder is made and registered as the checkpoint
    folder; on a cluster an unset folder is an error, because executors cannot share local disk.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="reefscore-")
    spark.sparkContext.setCheckpointDir(folder)
    return _configured_dir(spark).rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output under the shared working folder."""
    return "/".join([shared_dir(spark), "reefscore", *parts])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result as Parquet in the shared folder and read it back.

    This computes ``df`` once and cuts its lineage: later stages read the stored files, a lost
    executor costs a re-read instead of a recomputation from the raw tables, and every consumer
    of the result shares one copy.  What was shuffled on the way is deleted at once, since nothing
    reads it again.  Each call writes a fresh folder, which Hadoop deletes when
    the session's JVM ends: results are read lazily, so it cannot go earlier by itself.  Call
    ``discard`` once nothing will read it any more.
    """
    spark = df.sparkSession
    path = job_dir(spark, "work", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(_CLEANUP_KEY, "false")
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_CLEANUP_KEY, before)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    stored = spark.read.parquet(path)
    _STORED[stored] = path
    return stored


def discard(*stored: DataFrame) -> None:
    """Delete what ``materialize`` stored for these very DataFrames; what is derived from them can't be read any more."""
    for df in stored:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_STORED.pop(df))
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
