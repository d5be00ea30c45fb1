"""Survey operators: keying facts to samples, metadata checks, rollups and reference subsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefscore.functions import is_text, null_if, parse_code, parse_decimal, strict_sum
from reefscore.functions.columns import decimal_sql, null_if_sql
from reefscore.operators.relational import natural_join, pivot_counts

TAXON = ["family", "genus", "species"]
SAMPLE_TAXON = ["campaignid", "sample", *TAXON]

# Protection status values accepted by the metadata standard, compared exactly.
VALID_STATUSES = ("Fished", "No-Take", "I", "II", "III", "IV", "V", "VI")

# Accepted values of the two success flags, compared exactly.
VALID_FLAGS = ("TRUE", "FALSE")

# Orders left out of the large-bodied carnivore selection.
EXCLUDED_CARNIVORE_ORDERS = (
    "Anguilliformes",
    "Beloniformes",
    "Lampriformes",
    "Lophiiformes",
    "Notacanthiformes",
    "Ophidiiformes",
    "Osmeriformes",
    "Osteoglossiformes",
    "Saccopharyngiformes",
    "Siluriformes",
    "Stomiiformes",
    "Synbranchiformes",
    "Syngnathiformes",
    "Tetraodontiformes",
    "Zeiformes",
)


def attach_sample_keys(
    fact: DataFrame, metadata: DataFrame, drop: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Key fact rows with ``sample`` and ``campaignid`` of their sample's current metadata row.

    ``metadata`` must hold one row per ``sample_url`` (and ``by`` key; see ``latest_uploads``),
    so the left join never multiplies fact rows; orphans keep null keys.  The metadata side is
    not forced to broadcast, because it grows with the survey; adaptive execution picks the
    strategy and splits a skewed fact partition if one sample dominates.
    """
    join_keys = [*by, "sample_url"]
    keys = metadata.select(
        *[F.col(k).alias(f"__k_{k}") for k in join_keys], F.col("sample"), F.col("campaignid")
    )
    cond = None
    for k in join_keys:
        term = fact[k] == keys[f"__k_{k}"]
        cond = term if cond is None else cond & term
    out = fact.join(keys, cond, "left").drop(*[f"__k_{k}" for k in join_keys])
    return out.drop(*drop) if drop else out


def conform_metadata(metadata: DataFrame) -> DataFrame:
    """Typed metadata: numeric coordinates and depth, placeholders as null, flags kept as text."""
    return metadata.select(
        "sample_url",
        "campaignid",
        "sample",
        parse_decimal("latitude_dd").alias("latitude_dd"),
        parse_decimal("longitude_dd").alias("longitude_dd"),
        "date_time",
        "site",
        "location",
        "status",
        null_if(parse_decimal("depth_m"), 0.0).alias("depth_m"),
        "successful_count",
        "successful_length",
        null_if("observer_count", "Unknown").alias("observer_count"),
        null_if("observer_length", "Unknown").alias("observer_length"),
        "synthesis_id",
        "uploaded_at",
    )


def metadata_rule_sql() -> dict[str, str]:
    """One never-null SQL condition per metadata rule, true when a row breaks it."""
    lon, lat = decimal_sql("longitude_dd"), decimal_sql("latitude_dd")
    depth = f"CASE WHEN NOT coalesce(({decimal_sql('depth_m')}) = 0, false) THEN {decimal_sql('depth_m')} END"
    statuses = ", ".join(f"'{v}'" for v in VALID_STATUSES)
    flags = ", ".join(f"'{v}'" for v in VALID_FLAGS)
    return {
        "bad_longitude": f"coalesce(({lon}) > 180 OR ({lon}) < -180, true)",
        "bad_latitude": f"coalesce(({lat}) > 90 OR ({lat}) < -90, true)",
        "no_date_time": "date_time IS NULL",
        "no_depth": f"({depth}) IS NULL",
        "bad_status": f"NOT coalesce(status IN ({statuses}), false)",
        "bad_flags": f"NOT coalesce(successful_count IN ({flags}), false)"
        f" OR NOT coalesce(successful_length IN ({flags}), false)",
        "no_observer_count": "coalesce(successful_count = 'TRUE', false)"
        f" AND ({null_if_sql('observer_count', 'Unknown')}) IS NULL",
        "no_observer_length": "coalesce(successful_length = 'TRUE', false)"
        f" AND ({null_if_sql('observer_length', 'Unknown')}) IS NULL",
        "no_sample": "sample IS NULL",
    }


def metadata_failed_sql() -> str:
    """SQL condition: the row breaks at least one metadata rule."""
    return " OR ".join(f"({c})" for c in metadata_rule_sql().values())



def metadata_failed(metadata: DataFrame) -> Column:
    """True when a metadata row breaks any rule of the metadata standard."""
    return F.expr(metadata_failed_sql())


def validate_metadata(metadata: DataFrame) -> DataFrame:
    """Add ``metadata_score``: 'failed' when any rule is broken, else 'passed'."""
    return metadata.withColumn(
        "metadata_score", F.when(metadata_failed(metadata), "failed").otherwise("passed")
    )


def metadata_failure_reasons(metadata: DataFrame) -> DataFrame:
    """Failing metadata rows with one boolean per rule they break."""
    rules = metadata_rule_sql()
    return metadata.selectExpr("sample_url", "campaignid", *[f"{c} AS {n}" for n, c in rules.items()]).where(
        metadata_failed_sql()
    )


def campaign_pass_fail(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per campaign: failed, passed and total metadata rows, zero when none."""
    counts = pivot_counts(
        validate_metadata(metadata), [*by, "campaignid"], "metadata_score", ["failed", "passed"]
    )
    return counts.withColumn("total", F.col("failed") + F.col("passed"))


def length_upload_status(metadata: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per campaign, true when every sample says ``successful_length`` exactly 'No'."""
    return metadata.groupBy(*by, "campaignid").agg(
        F.bool_and(is_text("successful_length", "No")).alias("length_not_uploaded")
    )


def length_rollup(
    length_keyed: DataFrame, measured_only: bool, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``number`` per campaign, sample and taxon; null when any number is null.

    With ``measured_only`` 3D points (rows without ``length_mm``) are left out.  The sum is
    partial-aggregated before the shuffle, so a hot taxon costs one row per map task.
    """
    rows = length_keyed.where(F.col("length_mm").isNotNull()) if measured_only else length_keyed
    return rows.groupBy(*by, *SAMPLE_TAXON).agg(strict_sum("number").alias(name))


def campaign_totals(count_keyed: DataFrame, length_keyed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per campaign, the score denominators: count rows, total MaxN and fish in length rows.

    Both facts are reduced to one row per campaign first, then the two small results are
    full-joined, null campaign matching null campaign.
    """
    keys = [*by, "campaignid"]
    counts = count_keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_number_of_rows"), strict_sum("count").alias("total_count")
    )
    lengths = length_keyed.groupBy(*keys).agg(strict_sum("number").alias("number_of_lengths"))
    return natural_join(counts, lengths, "full", keys).select(
        *keys, "total_number_of_rows", "total_count", "number_of_lengths"
    )


def large_bodied_carnivores(
    life_history: DataFrame,
    min_trophic_level: float = 2.8,
    min_length_max_cm: float = 40.0,
    taxon_class: str = "Actinopterygii",
    excluded_orders: Sequence[str] = EXCLUDED_CARNIVORE_ORDERS,
) -> DataFrame:
    """Life-history taxa counted as large-bodied carnivores (``caab_code`` dropped).

    Strictly above both thresholds, of the given class, with a known length at maturity, and of
    an order not excluded; a null order is kept.
    """
    keep = carnivore_sql(min_trophic_level, min_length_max_cm, taxon_class, excluded_orders)
    return life_history.where(keep).drop("caab_code")


def carnivore_sql(
    min_trophic_level: float = 2.8,
    min_length_max_cm: float = 40.0,
    taxon_class: str = "Actinopterygii",
    excluded_orders: Sequence[str] = EXCLUDED_CARNIVORE_ORDERS,
) -> str:
    """SQL condition selecting large-bodied carnivores from life-history rows."""
    orders = ", ".join(f"'{o}'" for o in excluded_orders)
    return (
        f"coalesce(fb_trophic_level > {float(min_trophic_level)!r}, false)"
        f" AND coalesce(length_max_cm > {float(min_length_max_cm)!r}, false)"
        f" AND coalesce(class = '{taxon_class}', false)"
        " AND fb_length_at_maturity_cm IS NOT NULL"
        f" AND NOT coalesce(`order` IN ({orders}), false)"
    )


def life_history_lookup(life_history: DataFrame) -> DataFrame:
    """Life history keyed for joins to length rows: taxon, integer code and maximum length."""
    return life_history.select(*TAXON, parse_code("caab_code").alias("caab_code"), "length_max_cm")
