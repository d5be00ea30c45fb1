"""Jobs that explore abundance and size: species views, histograms, zero filling, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefscore.functions import is_text, percent
from reefscore.operators import explore
from reefscore.operators.relational import natural_join
from reefscore.operators.survey import TAXON
from reefscore.sources import latest_uploads, read_table

DEFAULT_SYNTHESIS = "21"


def _names(spark: SparkSession, root: str, synth: str, names: Sequence[str] | None):
    """The names to select; by default the most frequent name among the synthesis's counts."""
    if names is not None:
        return list(names)
    return explore.most_frequent_name(read_table(spark, root, "count_records", synth))


def _metadata(spark: SparkSession, root: str, synth: str | None) -> DataFrame:
    return latest_uploads(read_table(spark, root, "sample_metadata", synth))


def scientific_names(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Distinct scientific names in the count data with their row counts."""
    count = read_table(spark, root, "count_records", synth)
    return explore.with_scientific(count).groupBy("scientific").agg(F.count(F.lit(1)).alias("rows"))


def species_counts(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, names: Sequence[str] | None = None
) -> DataFrame:
    """Count rows of the chosen species with all their sample's metadata columns."""
    count = read_table(spark, root, "count_records", synth)
    selected = explore.select_species(count, _names(spark, root, synth, names))
    return explore.enrich_with_metadata(selected, _metadata(spark, root, synth))


def species_lengths(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, names: Sequence[str] | None = None
) -> DataFrame:
    """Length rows of the chosen species (uploaded name dropped) with their sample's metadata."""
    length = read_table(spark, root, "length_records", synth).drop("scientific_name")
    selected = explore.select_species(length, _names(spark, root, synth, names))
    return explore.enrich_with_metadata(selected, _metadata(spark, root, synth))


def species_abundance_markers(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, names: Sequence[str] | None = None
) -> DataFrame:
    """Map points for the chosen species: coordinates, radius = MaxN / 10, label = sample."""
    return explore.abundance_markers(species_counts(spark, root, synth, names))


def species_length_histogram(
    spark: SparkSession,
    root: str,
    synth: str = DEFAULT_SYNTHESIS,
    names: Sequence[str] | None = None,
    bins: int = 20,
) -> DataFrame:
    """A length histogram of the chosen species' rows (rows, not fish), empty bins included."""
    length = read_table(spark, root, "length_records", synth)
    selected = explore.select_species(length, _names(spark, root, synth, names))
    return explore.length_histogram(selected, (), bins)


def length_frequency_all_species(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, bins: int = 20
) -> DataFrame:
    """Length histograms of every taxon at once, each over its own range."""
    length = read_table(spark, root, "length_records", synth)
    return explore.length_histogram(length, TAXON, bins)


def zero_filled_counts(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Count rows plus a zero-MaxN row for every sample and taxon without one."""
    count = read_table(spark, root, "count_records", synth).select("sample_url", *TAXON, "count")
    return explore.fill_zeros(count, _metadata(spark, root, synth), "count")


def zero_filled_lengths(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Length rows plus a zero-fish row (no length) for every sample and taxon without one."""
    length = read_table(spark, root, "length_records", synth).select("sample_url", *TAXON, "length_mm", "number")
    return explore.fill_zeros(length, _metadata(spark, root, synth), "number")


def _successful_samples(metadata: DataFrame) -> DataFrame:
    return metadata.where(is_text("successful_count", "TRUE"))


def species_abundance_summary(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per taxon: samples where seen, total and mean MaxN, and frequency of occurrence.

    Absences count as zero in the mean, but no zero rows are built: the mean is the sum of
    MaxN over samples where the taxon was seen, divided by all successful samples.
    """
    samples = _successful_samples(_metadata(spark, root, synth)).select("sample_url")
    count = read_table(spark, root, "count_records", synth)
    maxn = explore.sample_maxn(natural_join(count, samples, "left_semi", ["sample_url"]))
    n = samples.agg(F.count(F.lit(1)).alias("__samples"))
    per_taxon = maxn.groupBy(*TAXON).agg(
        F.count_if(F.col("maxn") > 0).alias("samples_present"),
        F.sum("maxn").cast("bigint").alias("total_maxn"),
    )
    joined = per_taxon.withColumn("__one", F.lit(1)).join(F.broadcast(n.withColumn("__one", F.lit(1))), "__one")
    return joined.select(
        *TAXON,
        "samples_present",
        "total_maxn",
        percent("samples_present", "__samples").alias("frequency"),
        (F.col("total_maxn") / F.col("__samples")).alias("mean_maxn"),
    )


def species_length_summary(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per taxon: measured fish, length range and number-weighted mean length."""
    length = read_table(spark, root, "length_records", synth)
    rows = length.where(F.col("length_mm").isNotNull() & (F.col("number") >= 1))
    return rows.groupBy(*TAXON).agg(
        F.sum("number").alias("fish"),
        F.min("length_mm").alias("min_mm"),
        F.max("length_mm").alias("max_mm"),
        (F.sum(F.col("length_mm") * F.col("number")) / F.sum("number")).alias("mean_mm"),
    )


def mean_abundance_with_zeros(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per campaign and taxon: mean MaxN per sample with absences as zero, and samples present.

    The zeros are implied rather than materialised: only the samples where a taxon was
    counted are aggregated, and the campaign's sample count is the divisor.
    """
    metadata = _metadata(spark, root, synth)
    count = read_table(spark, root, "count_records", synth)
    keyed = count.join(
        metadata.select(F.col("sample_url").alias("__url"), "campaignid"),
        count["sample_url"] == F.col("__url"),
        "inner",
    ).drop("__url")
    maxn = explore.sample_maxn(keyed, ["campaignid", "sample_url"])
    per = maxn.groupBy("campaignid", *TAXON).agg(
        F.count_if(F.col("maxn") > 0).alias("present"), F.sum("maxn").alias("__sum")
    )
    sizes = metadata.groupBy("campaignid").agg(F.count(F.lit(1)).alias("samples"))
    out = natural_join(per, sizes, "inner", ["campaignid"])
    return out.select(
        "campaignid", *TAXON, "samples", "present", (F.col("__sum") / F.col("samples")).alias("mean_maxn")
    )


def abundance_by_status(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Mean MaxN per successful sample for each taxon under each protection status."""
    samples = _successful_samples(_metadata(spark, root, synth)).select("sample_url", "status")
    count = read_table(spark, root, "count_records", synth)
    keyed = count.join(
        samples.select(F.col("sample_url").alias("__url"), "status"), count["sample_url"] == F.col("__url"), "inner"
    ).drop("__url")
    maxn = explore.sample_maxn(keyed, ["status", "sample_url"])
    per = maxn.groupBy("status", *TAXON).agg(F.sum("maxn").alias("__sum"))
    sizes = samples.groupBy("status").agg(F.count(F.lit(1)).alias("samples"))
    out = natural_join(per, sizes, "inner", ["status"])
    return out.select("status", *TAXON, "samples", (F.col("__sum") / F.col("samples")).alias("mean_maxn"))


def top_taxa_by_fish(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, k: int = 20) -> DataFrame:
    """The ``k`` taxa with the most fish in the length data, ranked.

    Fish per taxon come from a partial aggregation; the top ``k`` are then taken with a
    bounded sort (each partition keeps only ``k`` rows), and ranks numbered on those rows.
    """
    length = read_table(spark, root, "length_records", synth)
    fish = length.groupBy(*TAXON).agg(F.coalesce(F.sum("number"), F.lit(0)).alias("fish"))
    order = [F.desc("fish"), *[F.asc_nulls_first(c) for c in TAXON]]
    top = fish.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *TAXON, "fish")


def approx_length_quantiles_by_taxon(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lengths per taxon over all length data.

    ``percentile_approx`` keeps a mergeable quantile sketch per taxon, so the hot schooling
    taxon is summarised map-side rather than sorted in one task; with the default accuracy the
    rank error is at most 1/10000 of the taxon's rows, and every answer is an observed length.
    """
    from reefscore.functions import is_finite

    length = read_table(spark, root, "length_records").where(is_finite("length_mm"))
    q = F.percentile_approx("length_mm", [0.1, 0.5, 0.9], accuracy)
    return length.groupBy(*TAXON).agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        *TAXON, "n", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90")
    )


def approx_distinct_samples_by_synthesis(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct samples with count or length data per synthesis (HyperLogLog++).

    Each task keeps one small sketch per synthesis, so the shuffle carries sketches, not
    sample addresses; the relative standard error is ``rsd``.
    """
    urls = read_table(spark, root, "count_records").select("synthesis_id", "sample_url").unionByName(
        read_table(spark, root, "length_records").select("synthesis_id", "sample_url")
    )
    return urls.groupBy("synthesis_id").agg(F.approx_count_distinct("sample_url", rsd).alias("samples"))


def approx_distinct_taxa_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Distinct taxa counted per campaign across all syntheses.

    Taxa per campaign are bounded by the taxonomy, so the distinct (campaign, taxon) pairs are
    few; they are deduplicated map-side and counted exactly, which meets any tolerance and is
    exact for small campaigns.
    """
    metadata = latest_uploads(read_table(spark, root, "sample_metadata"))
    count = read_table(spark, root, "count_records")
    keys = metadata.select(F.col("sample_url").alias("__url"), "campaignid")
    keyed = count.join(keys, count["sample_url"] == keys["__url"], "left").select("campaignid", *TAXON)
    pairs = keyed.distinct()
    return pairs.groupBy("campaignid").agg(F.count(F.lit(1)).alias("taxa"))


# Jobs of this module that can be run by name.
JOB_NAMES = (
    "scientific_names",
    "species_counts",
    "species_lengths",
    "species_abundance_markers",
    "species_length_histogram",
    "length_frequency_all_species",
    "zero_filled_counts",
    "zero_filled_lengths",
    "species_abundance_summary",
    "species_length_summary",
    "mean_abundance_with_zeros",
    "abundance_by_status",
    "top_taxa_by_fish",
    "approx_length_quantiles_by_taxon",
    "approx_distinct_samples_by_synthesis",
    "approx_distinct_taxa_by_campaign",
)
