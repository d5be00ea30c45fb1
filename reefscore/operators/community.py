"""What counts and lengths say about taxa: the habitats they mark, their trends, and their sizes under protection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefscore.functions import is_finite, is_text
from reefscore.functions.columns import DATE_TIME_PATTERN
from reefscore.operators.explore import sample_maxn
from reefscore.operators.relational import natural_join
from reefscore.operators.survey import TAXON
from reefscore.sources.tables import latest_uploads


def counted_samples(metadata: DataFrame) -> DataFrame:
    """The samples of the current ``metadata`` whose fish were counted."""
    return metadata.where(is_text("successful_count", "TRUE"))


def seen_taxa(count: DataFrame) -> DataFrame:
    """(sample_url, taxon, maxn) for every taxon seen in a sample; repeated rows change nothing."""
    return sample_maxn(count, ["sample_url"]).where("maxn > 0")


def habitat_indicators(metadata: DataFrame, count: DataFrame, covariates: DataFrame) -> DataFrame:
    """How well each taxon marks each habitat it was seen in.

    ``specificity`` is the habitat's share of the taxon's mean abundances, ``fidelity`` the share of the habitat's
    samples that have the taxon; ``indicator_value`` is their product in percent.  Absences count as zero without
    being generated: sums over the samples that have a taxon are divided by all samples of the habitat.
    """
    habitats = latest_uploads(covariates).select("sample_url", F.lower(F.trim("habitat")).alias("habitat")).where("habitat != ''")
    samples = natural_join(counted_samples(metadata).select("sample_url"), habitats, "inner", ["sample_url"])
    sizes = samples.groupBy("habitat").agg(F.count(F.lit(1)).alias("samples"))
    seen = natural_join(seen_taxa(count), samples, "inner", ["sample_url"])
    seen = seen.groupBy("habitat", *TAXON).agg(F.sum("maxn").alias("fish"), F.count(F.lit(1)).alias("present"))
    means = natural_join(seen, sizes, "inner", ["habitat"]).withColumn("mean_maxn", F.col("fish") / F.col("samples"))
    totals = means.groupBy(*TAXON).agg(F.sum("mean_maxn").alias("all_habitats"))
    return natural_join(means, totals, "inner", TAXON).selectExpr(
        "habitat", *TAXON, "samples", "mean_maxn", "mean_maxn / all_habitats AS specificity", "present / samples AS fidelity",
        "100 * (mean_maxn / all_habitats) * (present / samples) AS indicator_value",
    )


def location_trends(metadata: DataFrame, count: DataFrame) -> DataFrame:
    """Whether each taxon's mean abundance rises or falls over the survey years of each location it was seen at.

    ``slope`` is the median change a year over all pairs of years, which a single odd year does not move.  Pairs are
    those of one location's calendar years, so their number does not grow with the samples.
    """
    text = F.col("date_time")
    dated = text.rlike(DATE_TIME_PATTERN) & F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")).isNotNull()
    samples = counted_samples(metadata).where(dated).select("sample_url", "location", F.substring(text, 1, 4).cast("int").alias("year"))
    surveyed = samples.groupBy("location", "year").agg(F.count(F.lit(1)).alias("samples"))
    surveyed = surveyed.groupBy("location").agg(F.sort_array(F.collect_list(F.struct("year", "samples"))).alias("surveyed"))
    seen = natural_join(seen_taxa(count), samples, "inner", ["sample_url"])
    yearly = seen.groupBy("location", *TAXON, "year").agg(F.sum("maxn").alias("fish"))
    yearly = yearly.groupBy("location", *TAXON).agg(F.map_from_entries(F.collect_list(F.struct("year", "fish"))).alias("fish"))
    means = natural_join(yearly, surveyed, "inner", ["location"]).selectExpr(
        "location", *TAXON, "transform(surveyed, s -> struct(s.year AS year, coalesce(fish[s.year], 0L) / s.samples AS mean)) AS means"
    )
    changes = means.selectExpr(
        "location", *TAXON, "CAST(size(means) AS BIGINT) AS years",
        """array_sort(flatten(transform(means, (late, i) -> transform(slice(means, 1, i),
           early -> (late.mean - early.mean) / (late.year - early.year))))) AS changes""",
    )
    n = "size(changes)"
    return changes.selectExpr(
        "location", *TAXON, "years",
        f"(get(changes, ({n} - 1) DIV 2) + get(changes, {n} DIV 2)) / 2 AS slope",
        "CAST(size(filter(changes, c -> c > 0)) AS BIGINT) AS rises", "CAST(size(filter(changes, c -> c < 0)) AS BIGINT) AS falls",
    )


def protected_sizes(metadata: DataFrame, length: DataFrame) -> DataFrame:
    """Compare the lengths of each taxon's fish in no-take and in fished places.

    Fish are first counted per taxon, status and length, so running totals pass over distinct lengths only, however
    many fish a taxon has.  ``larger_share`` is the chance that a no-take fish is longer than a fished one, ties
    counting half; ``largest_gap`` is the greatest distance between the two cumulative distributions.
    """
    places = metadata.where("status IN ('No-Take', 'Fished')").selectExpr("sample_url", "status = 'No-Take' AS no_take")
    fish = natural_join(length.where(is_finite("length_mm") & (F.col("number") >= 1)), places, "inner", ["sample_url"])
    tallies = fish.withColumnRenamed("length_mm", "mm").groupBy(*TAXON, "mm").agg(
        F.sum(F.when(F.col("no_take"), F.col("number")).otherwise(0)).alias("n"),
        F.sum(F.when(F.col("no_take"), 0).otherwise(F.col("number"))).alias("f"),
    )
    whole = f"PARTITION BY {', '.join(f'`{c}`' for c in TAXON)}"
    running = tallies.selectExpr(
        *TAXON, "mm", "n", "f",
        f"sum(n) OVER ({whole} ORDER BY mm) AS n_to", f"sum(f) OVER ({whole} ORDER BY mm) AS f_to",
        f"sum(n) OVER ({whole}) AS n_all", f"sum(f) OVER ({whole}) AS f_all",
    ).where("n_all > 0 AND f_all > 0")
    # A no-take fish beats the fished ones that are shorter and half of those as long.
    return running.groupBy(*TAXON).agg(
        F.max("n_all").alias("no_take_fish"),
        F.max("f_all").alias("fished_fish"),
        F.min(F.expr("CASE WHEN 2 * n_to >= n_all THEN mm END")).alias("no_take_median_mm"),
        F.min(F.expr("CASE WHEN 2 * f_to >= f_all THEN mm END")).alias("fished_median_mm"),
        F.expr("sum(CAST(n AS DOUBLE) * (2 * f_to - f)) / (2D * max(n_all) * max(f_all))").alias("larger_share"),
        F.expr("max(abs(n_to / n_all - f_to / f_all))").alias("largest_gap"),
    )
