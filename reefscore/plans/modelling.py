"""Jobs that prepare and fit models of fish abundance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.functions import in_set, is_finite, is_text
from reefscore.operators import modelling
from reefscore.operators.relational import natural_join
from reefscore.operators.survey import TAXON
from reefscore.sources import latest_uploads, load_inputs, read_table
from reefscore.sources.workspace import materialize

DEFAULT_SYNTHESIS = "21"

#: What is allowed for when protected and fished places are compared.
ADJUSTED_FOR = ("depth_m", "relief", "visibility_m", "distance_to_coast_km")


def attach_covariates(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """One row per sample with what abundance models take into account: place, time, status, habitat and surroundings."""
    metadata = latest_uploads(read_table(spark, root, "sample_metadata", synth))
    return modelling.describe_samples(metadata, read_table(spark, root, "sample_covariates"))


def abundance_model_table(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Each counted sample's covariates beside its abundance, species richness and carnivores."""
    s = load_inputs(spark, root, synth)
    return modelling.abundance_table(s.metadata, s.count, s.length, s.life_history, read_table(spark, root, "sample_covariates"))


def protection_effect_model(spark: SparkSession, root: str) -> DataFrame:
    """How abundance differs between no-take and fished places of all syntheses, other things being equal.

    A Poisson regression of total abundance; the ``ratio`` of ``no_take`` is the factor by which no-take places
    hold more fish than fished ones of the same depth, relief, visibility and distance to the coast.
    """
    by = ["synthesis_id"]
    metadata = latest_uploads(read_table(spark, root, "sample_metadata"), by)
    compared = metadata.where(is_text("successful_count", "TRUE") & in_set("status", ("Fished", "No-Take")))
    samples = modelling.describe_samples(compared, read_table(spark, root, "sample_covariates"), by)
    for term in ADJUSTED_FOR:
        samples = samples.where(is_finite(term))
    fish = modelling.sample_abundance(read_table(spark, root, "count_records"), read_table(spark, root, "life_history"), by)
    rows = natural_join(samples, fish, "left", [*by, "sample_url"]).select(
        F.coalesce("total_abundance", F.lit(0)).alias("total_abundance"), is_text("status", "No-Take").cast("int").alias("no_take"), *ADJUSTED_FOR
    )
    return modelling.fit_poisson(materialize(rows, "compared-samples"), "total_abundance", ["no_take", *ADJUSTED_FOR])


def species_accumulation_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, the taxa expected from any number of its samples: a curve that levels off once few are left to find."""
    by = ["synthesis_id"]
    metadata = latest_uploads(read_table(spark, root, "sample_metadata"), by)
    key = F.struct(*by, "sample_url").alias("key")
    samples = metadata.where(is_text("successful_count", "TRUE")).select(key, *by, "campaignid")
    # Hardly any rows repeat, so they are dealt out before they are compared, once, by the key that they meet their sample on
    # (a struct, in which null equals null).  With a fixed number of parts Spark does not merge them into larger ones again.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = read_table(spark, root, "count_records").where("`count` > 0").select(key, *TAXON)
    seen = counted.repartition(parts, "key").distinct()
    return modelling.expected_taxa(samples, seen.join(samples, "key"), [*by, "campaignid"])


# Jobs of this module that can be run by name.
JOB_NAMES = ("attach_covariates", "abundance_model_table", "protection_effect_model", "species_accumulation_by_campaign")
