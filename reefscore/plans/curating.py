"""Jobs that turn the quality rules into data: checked tables for analysis, and corrections for field spellings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.operators import curation
from reefscore.operators.relational import natural_join
from reefscore.operators.survey import TAXON
from reefscore.sources import job_dir, read_table, table_path, write_table
from reefscore.sources.snapshots import source_name
from reefscore.sources.workspace import discard, materialize

DEFAULT_SYNTHESIS = "21"


def publish_checked_synthesis(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, out: str | None = None) -> DataFrame:
    """Split a synthesis into rows fit for analysis and rows set aside, and report how many rows got which verdict.

    ``<out>/kept`` holds the three tables with their columns unchanged, so every job can read it in place of the
    archive; ``<out>/set_aside`` holds the other rows, each with its verdict.  A rerun replaces both.  ``out`` is by
    default a folder under the session's shared one, named after ``root``.
    """
    target = out or job_dir(spark, "checked", source_name([root]), f"synthesis_id={synth}")
    life_history = read_table(spark, root, "life_history")
    metadata = materialize(curation.metadata_verdicts(read_table(spark, root, "sample_metadata", synth)), "verdicts")
    reports = []
    for name in ("sample_metadata", "count_records", "length_records"):
        if name == "sample_metadata":
            rows = metadata
        else:
            rows = materialize(curation.fact_verdicts(read_table(spark, root, name, synth), metadata, life_history), "verdicts")
        write_table(rows.where("verdict = 'kept'").drop("verdict"), table_path(f"{target}/kept", name))
        write_table(rows.where("verdict != 'kept'"), table_path(f"{target}/set_aside", name))
        report = rows.groupBy("verdict").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sample_url").alias("samples"))
        reports.append(materialize(report.select(F.lit(name).alias("table_name"), "verdict", "rows", "samples"), "verdict-report"))
        if name != "sample_metadata":
            discard(rows)
    discard(metadata)
    return reduce(DataFrame.unionByName, reports)


def taxon_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For every recorded taxon that the life-history table lacks, the listed taxon with the closest name."""
    life_history = read_table(spark, root, "life_history")
    facts = [read_table(spark, root, name).groupBy(*TAXON).agg(F.count(F.lit(1)).alias("rows")) for name in ("count_records", "length_records")]
    recorded = facts[0].union(facts[1]).groupBy(*TAXON).agg(F.sum("rows").alias("rows"))
    unlisted = natural_join(recorded, life_history.select(*TAXON).distinct(), "left_anti", TAXON)
    return curation.suggest_taxa(materialize(unlisted, "unlisted-taxa"), life_history)


# Jobs of this module that can be run by name.
JOB_NAMES = ("publish_checked_synthesis", "taxon_name_suggestions")
