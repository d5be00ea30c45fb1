"""Jobs that compare fish communities between habitats, years and protection, over all syntheses together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reefscore.operators import community
from reefscore.sources import latest_uploads, read_table


def indicator_taxa_by_habitat(spark: SparkSession, root: str) -> DataFrame:
    """The taxa that mark each habitat: found mostly there and in most of its samples."""
    metadata = latest_uploads(read_table(spark, root, "sample_metadata"))
    return community.habitat_indicators(metadata, read_table(spark, root, "count_records"), read_table(spark, root, "sample_covariates"))


def taxon_trends_by_location(spark: SparkSession, root: str) -> DataFrame:
    """For every taxon at every location, whether its abundance rises or falls over the survey years."""
    metadata = latest_uploads(read_table(spark, root, "sample_metadata"))
    return community.location_trends(metadata, read_table(spark, root, "count_records"))


def size_structure_by_protection(spark: SparkSession, root: str) -> DataFrame:
    """For every taxon, whether measured fish are larger in no-take than in fished places."""
    metadata = latest_uploads(read_table(spark, root, "sample_metadata"))
    return community.protected_sizes(metadata, read_table(spark, root, "length_records"))


# Jobs of this module that can be run by name.
JOB_NAMES = ("indicator_taxa_by_habitat", "taxon_trends_by_location", "size_structure_by_protection")
