"""Exploring species: selection by name, map markers, length histograms and zero filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefscore.functions import is_finite, parse_decimal, scientific_name
from reefscore.operators.relational import natural_join
from reefscore.operators.survey import TAXON

# Metadata columns that describe the sample rather than the upload.
METADATA_ATTRIBUTES = (
    "campaignid",
    "sample",
    "latitude_dd",
    "longitude_dd",
    "date_time",
    "site",
    "location",
    "status",
    "depth_m",
    "successful_count",
    "successful_length",
    "observer_count",
    "observer_length",
)


def with_scientific(df: DataFrame) -> DataFrame:
    return df.withColumn("scientific", scientific_name("genus", "species"))


def most_frequent_name(count: DataFrame) -> DataFrame:
    """One row: the scientific name with the most count rows (ties by name)."""
    named = with_scientific(count).groupBy("scientific").agg(F.count(F.lit(1)).alias("__rows"))
    return named.orderBy(F.desc("__rows"), F.asc("scientific")).limit(1).select("scientific")


def select_species(fact: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Fact rows whose scientific name equals one of ``names`` exactly, with ``scientific``.

    ``names`` is a list, or a DataFrame of a ``scientific`` column computed by Spark (for
    example :func:`most_frequent_name`); a list becomes an ``isin`` filter next to the scan.
    """
    named = with_scientific(fact)
    if isinstance(names, DataFrame):
        chosen = F.broadcast(names.select(F.col("scientific").alias("__name")).distinct())
        return named.join(chosen, named["scientific"] == chosen["__name"], "left_semi")
    return named.where(F.col("scientific").isin(list(names)))


def enrich_with_metadata(selected: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add every descriptive metadata column of the row's sample (null for orphans)."""
    attrs = metadata.select(F.col("sample_url").alias("__url"), *METADATA_ATTRIBUTES)
    joined = selected.join(attrs, selected["sample_url"] == attrs["__url"], "left").drop("__url")
    return joined


def abundance_markers(species_counts: DataFrame) -> DataFrame:
    """One map point per count row with coordinates: radius from MaxN, sample as label."""
    lat = parse_decimal("latitude_dd")
    lon = parse_decimal("longitude_dd")
    return species_counts.select(
        "sample_url",
        lat.alias("latitude_dd"),
        lon.alias("longitude_dd"),
        (F.col("count").cast("double") / F.lit(10.0)).alias("radius"),
        F.col("sample").alias("label"),
        "count",
    ).where(F.col("latitude_dd").isNotNull() & F.col("longitude_dd").isNotNull())


def length_histogram(lengths: DataFrame, group: Sequence[str] = (), bins: int = 20) -> DataFrame:
    """Histogram of ``length_mm`` per group: ``(*group, bin, lower, upper, n)``.

    Counts rows (not fish).  Null, NaN and infinite lengths are ignored.  Bin width is
    ``(max - min) / (bins - 1)`` from the group's own range, bins are closed on the right
    and centred so that the smallest value falls in bin 1; empty bins are emitted with n = 0.
    A group whose values are all equal (or ``bins = 1``) has one bin spanning min to max.

    Rows are first counted per group and length, so range and bins come from those tallies and a
    group with many rows costs one row per distinct length.
    """
    keys = list(group) or ["__all"]
    values = lengths.where(is_finite("length_mm")).select(*group, "length_mm")
    if not group:
        values = values.withColumn("__all", F.lit(0))
    values = values.groupBy(*keys, "length_mm").agg(F.count(F.lit(1)).alias("__rows"))
    stats = values.groupBy(*keys).agg(F.min("length_mm").alias("__min"), F.max("length_mm").alias("__max"))
    single = (F.col("__min") == F.col("__max")) | F.lit(bins <= 1)
    width = (F.col("__max") - F.col("__min")) / F.lit(float(max(bins - 1, 1)))
    stats = (
        stats.withColumn("__single", single)
        .withColumn("__w", width)
        .withColumn(
            "__origin",
            F.when(
                ~F.col("__single"),
                F.col("__w") / 2 + F.floor((F.col("__min") - F.col("__w") / 2) / F.col("__w")) * F.col("__w"),
            ),
        )
    )
    if not group:
        stats = F.broadcast(stats)
    placed = natural_join(values, stats, "inner", keys)
    raw_bin = F.ceil((F.col("length_mm") - F.col("__origin")) / F.col("__w"))
    placed = placed.withColumn(
        "bin",
        F.when(F.col("__single"), F.lit(1))
        .otherwise(F.least(F.lit(bins), F.greatest(F.lit(1), raw_bin)))
        .cast("int"),
    )
    counts = placed.groupBy(*keys, "bin").agg(F.sum("__rows").alias("n"))
    grid = stats.select(
        *keys,
        "__min",
        "__max",
        "__single",
        "__w",
        "__origin",
        F.explode(F.sequence(F.lit(1), F.when(F.col("__single"), F.lit(1)).otherwise(F.lit(bins)))).alias("bin"),
    )
    out = natural_join(grid, counts, "left", [*keys, "bin"])
    lower = F.when(F.col("__single"), F.col("__min")).otherwise(F.col("__origin") + (F.col("bin") - 1) * F.col("__w"))
    upper = F.when(F.col("__single"), F.col("__max")).otherwise(F.col("__origin") + F.col("bin") * F.col("__w"))
    return out.select(
        *group,
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def fill_zeros(
    fact: DataFrame,
    samples: DataFrame,
    measure: str,
    zero_columns: dict | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Add a zero row for every (sample, taxon) pair that has no fact row.

    ``samples`` holds the distinct ``sample_url`` values of the metadata; the taxa are the
    distinct taxa of ``fact``.  Existing rows pass through untouched (orphans and repeats
    included), so sums are unchanged and a second fill adds nothing.

    The grid of samples by taxa is the output itself and is large by nature, so it is neither
    shuffled nor sent anywhere: a sample travels as one row with the taxa it has, meets the taxa
    in ``buckets`` lists, and what it lacks of a list is written out where it is found.  The left
    join keeps Spark from broadcasting the samples, which it takes for as few as before they were
    spread over the buckets.
    """
    zero_columns = zero_columns or {}
    taxon = F.struct(*TAXON)
    bucket = F.pmod(F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in TAXON]), F.lit(buckets)).cast("int")
    taxa = fact.select(*TAXON).distinct().groupBy(bucket.alias("__bucket")).agg(F.collect_list(taxon).alias("__taxa"))
    seen = fact.select("sample_url", F.struct(bucket.alias("bucket"), taxon.alias("taxon")).alias("__seen"))
    listed = samples.select("sample_url", F.lit(True).alias("__listed"))
    each = listed.unionByName(seen, allowMissingColumns=True).groupBy("sample_url").agg(
        F.bool_or("__listed").alias("__listed"), F.collect_set("__seen").alias("__seen")
    )
    spread = each.where("__listed").select("sample_url", "__seen", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("__bucket"))
    spread = spread.withColumn("__seen", F.expr("transform(filter(__seen, s -> s.bucket = __bucket), s -> s.taxon)"))
    # Row by row, as array_except would compare all taxa of a list with each other for every sample.
    grid = spread.join(taxa, "__bucket", "left").select("sample_url", "__seen", F.inline("__taxa"))
    missing = grid.where((F.size("__seen") == 0) | ~F.array_contains("__seen", taxon))
    types = dict(fact.dtypes)
    fills = []
    for c in fact.columns:
        if c in ("sample_url", *TAXON):
            fills.append(F.col(c))
        elif c == measure:
            fills.append(F.lit(0).cast(types[c]).alias(c))
        elif c in zero_columns:
            fills.append(F.lit(zero_columns[c]).cast(types[c]).alias(c))
        else:
            fills.append(F.lit(None).cast(types[c]).alias(c))
    return fact.unionByName(missing.select(*fills))


def sample_maxn(count: DataFrame, keys: Sequence[str] = ("sample_url",)) -> DataFrame:
    """A sample's MaxN per taxon: the greatest non-null count among its rows (0 if none)."""
    return count.groupBy(*keys, *TAXON).agg(F.coalesce(F.max("count"), F.lit(0)).alias("maxn"))
