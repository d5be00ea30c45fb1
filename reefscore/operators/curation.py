"""Sort survey rows into those fit for analysis and those set aside, and find the names that misspelt taxa stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefscore.operators.relational import natural_join
from reefscore.operators.survey import TAXON, life_history_lookup, metadata_failed_sql
from reefscore.sources.workspace import materialize


def _numbered_copies(df: DataFrame) -> DataFrame:
    """``df`` with ``copy`` from 1 on among rows that are equal in every column.  Copies are merged before they are moved."""
    merged = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")


def metadata_verdicts(uploads: DataFrame) -> DataFrame:
    """Every metadata upload with its verdict: superseded by a later one or a copy, invalid, or kept."""
    latest = uploads.groupBy("sample_url").agg(F.max("uploaded_at").alias("latest_upload"))
    rows = natural_join(_numbered_copies(uploads), latest, "inner", ["sample_url"])
    verdict = F.when(F.expr("uploaded_at < latest_upload OR copy > 1"), "superseded").when(F.expr(metadata_failed_sql()), "invalid")
    return rows.select(*uploads.columns, verdict.otherwise("kept").alias("verdict"))


def fact_verdicts(facts: DataFrame, metadata: DataFrame, life_history: DataFrame) -> DataFrame:
    """Every count or length row with the first verdict that applies to it.

    ``metadata`` is what ``metadata_verdicts`` gives.  orphan: no metadata; invalid_sample: its metadata is invalid;
    unlisted_taxon: not in ``life_history``; then oversized for length rows, which are longer than some listing of
    their taxon and code allows, or repeat for count rows, of which one copy stays; else kept.  Equal length rows may
    be different fish, so all of them stay.
    """
    measured = "length_mm" in facts.columns
    samples = metadata.where("verdict != 'superseded'").selectExpr("sample_url", "verdict = 'invalid' AS invalid")
    listed = life_history.select(*TAXON, F.lit(True).alias("listed")).distinct()
    rows = natural_join(facts if measured else _numbered_copies(facts), samples, "left", ["sample_url"])
    rows = natural_join(rows, listed, "left", TAXON)
    if measured:
        limits = life_history_lookup(life_history).groupBy(*TAXON, "caab_code").agg(F.min("length_max_cm").alias("limit_cm"))
        rows = natural_join(rows, limits, "left", [*TAXON, "caab_code"])
        last: Column = F.when(F.expr("length_mm > limit_cm * 10"), "oversized")
    else:
        last = F.when(F.col("copy") > 1, "repeat")
    verdict = F.when(F.col("invalid").isNull(), "orphan").when(F.col("invalid"), "invalid_sample").when(F.col("listed").isNull(), "unlisted_taxon")
    return rows.select(*facts.columns, F.coalesce(verdict, last, F.lit("kept")).alias("verdict"))


def plain_name() -> Column:
    """Genus and species in lower case with single spaces; null if either is."""
    return F.expr(r"trim(regexp_replace(lower(concat(genus, ' ', species)), '\\s+', ' '))")


# A name of size n is cut into radius + 1 pieces, the last ones a character longer if need be.
_PIECE = """
  SELECT *, CAST(n DIV ({radius} + 1) + IF(i > {radius} - n % ({radius} + 1), 1, 0) AS INT) AS size,
    CAST(i * (n DIV ({radius} + 1)) + greatest(0, i + n % ({radius} + 1) - {radius} - 1) AS INT) AS start
"""

# Of radius + 1 pieces, radius edits leave one untouched, and move it no further than they leave for both its sides.
WITHIN = f"""
WITH pieces AS (
  SELECT near, n, i, substring(near, start + 1, size) AS piece
  FROM ({_PIECE} FROM (SELECT near, length(near) AS n, explode(sequence(0, {{radius}})) AS i FROM {{listed}}))
),
lengths AS (
  SELECT *, explode(sequence(greatest(0, length(name) - {{radius}}), length(name) + {{radius}})) AS n FROM {{names}}
),
shifts AS (
  SELECT *, explode(sequence(-CAST(({{radius}} - length(name) + n) DIV 2 AS INT), CAST(({{radius}} + length(name) - n) DIV 2 AS INT))) AS shift
  FROM ({_PIECE} FROM (SELECT *, explode(sequence(0, {{radius}})) AS i FROM lengths))
),
asked AS (
  SELECT DISTINCT name, n, i, substring(name, start + shift + 1, size) AS piece
  FROM shifts WHERE start + shift >= 0 AND start + shift + size <= length(name)
),
met AS (SELECT DISTINCT name, near FROM asked JOIN pieces USING (n, i, piece)),
measured AS (SELECT name, near, levenshtein(name, near, {{radius}}) AS distance FROM met)
SELECT name, near, distance
FROM (SELECT *, min(distance) OVER (PARTITION BY name) AS least FROM measured WHERE distance >= 0) WHERE distance = least
"""


def nearest_names(names: DataFrame, listed: DataFrame) -> DataFrame:
    """For each of ``names`` (name) those of ``listed`` (near) that take the fewest edits to reach: (name, near, distance).

    Names are looked up within a radius that doubles until all have met one, by pieces that such a neighbour must
    share with them, so only likely pairs are measured.  Null names are left out.
    """
    spark = names.sparkSession
    left = materialize(names.where("name IS NOT NULL").distinct(), "open-names")
    listed = materialize(listed.where("near IS NOT NULL").distinct(), "listed-names")
    longest = max(t.agg(F.max(F.length(t.columns[0]))).first()[0] or 0 for t in (left, listed))
    radius, found = 1, left.selectExpr("name", "name AS near", "0 AS distance").where("false")
    while not (left.isEmpty() or listed.isEmpty()):
        near = materialize(spark.sql(WITHIN, names=left, listed=listed, radius=radius), "nearest-names")
        found, left = found.union(near), materialize(left.join(near, "name", "left_anti"), "open-names")
        if radius > longest:
            break
        radius *= 2
    return found


def suggest_taxa(recorded: DataFrame, life_history: DataFrame) -> DataFrame:
    """For every taxon in ``recorded`` (family, genus, species, rows) the listed taxon whose name is closest.

    ``candidates`` counts the listed taxa at that distance; the first of them in order of the text is suggested.
    """
    listed = life_history.select(*TAXON).distinct().withColumn("near", plain_name())
    named = recorded.withColumn("name", plain_name())
    taxa = nearest_names(named.select("name"), listed.select("near")).join(listed, "near")
    best = taxa.groupBy("name").agg(
        F.first("distance").alias("distance"), F.count(F.lit(1)).alias("candidates"), F.min(F.struct(*TAXON)).alias("suggested")
    )
    return named.join(best, "name", "left").select(
        *TAXON, "rows", *[F.col(f"suggested.{c}").alias(f"suggested_{c}") for c in TAXON], "distance", F.coalesce("candidates", F.lit(0)).alias("candidates")
    )
