"""Jobs that score survey campaigns.

Each job takes the Spark session and the folder holding the archive tables, reads one synthesis
(``synth``) and returns a DataFrame.  The current metadata is the latest upload per sample, and
fact rows are keyed to it by ``sample_url``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.operators import reconcile, survey
from reefscore.operators.relational import natural_join
from reefscore.operators.scorecard import ScoreInputs, campaign_scores, score_inputs, scorecard
from reefscore.operators.trend import monthly_scores
from reefscore.sources import SCORE_COLUMNS, job_dir, latest_uploads, load_inputs, read_table, write_table

DEFAULT_SYNTHESIS = "21"


def _inputs(spark: SparkSession, root: str, synth: str, materialize: bool = False) -> ScoreInputs:
    s = load_inputs(spark, root, synth)
    return score_inputs(s.metadata, s.count, s.length, s.life_history, materialize=materialize)


def _score(spark: SparkSession, root: str, synth: str, score: str) -> DataFrame:
    return campaign_scores(_inputs(spark, root, synth), score)


def metadata_format(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Score 1 per campaign: percent of metadata rows meeting the metadata standard."""
    return _score(spark, root, synth, "metadata_format")


def metadata_matches_count(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Score 2 per campaign: percent of count sample keys found in the metadata."""
    return _score(spark, root, synth, "metadata_matches_count")


def metadata_matches_length(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Score 3 per campaign: percent of length sample keys found in the metadata."""
    return _score(spark, root, synth, "metadata_matches_length")


def count_matches_schema(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Score 4 per campaign: percent of distinct counted taxa listed in life history."""
    return _score(spark, root, synth, "count_matches_schema")


def count_vs_length(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Score 5 per campaign: percent of counts equal to some length-plus-3D-point total."""
    return _score(spark, root, synth, "count_vs_length")


def count_less_length(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Score 6 per campaign: fish measured beyond MaxN, percent of total MaxN."""
    return _score(spark, root, synth, "count_less_length")


def count_greater_length(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Score 7 per campaign: fish counted but not measured, percent of total MaxN."""
    return _score(spark, root, synth, "count_greater_length")


def count_less_length_large_bodied_carnivores(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS
) -> DataFrame:
    """Score 8 per campaign: score 6 over large-bodied carnivore taxa only."""
    return _score(spark, root, synth, "count_less_length_large_bodied_carnivores")


def count_greater_length_large_bodied_carnivores(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS
) -> DataFrame:
    """Score 9 per campaign: score 7 over large-bodied carnivore taxa only."""
    return _score(spark, root, synth, "count_greater_length_large_bodied_carnivores")


def length_greater_maximum_size(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Score 10 per campaign: fish longer than their taxon's maximum, percent of all fish."""
    return _score(spark, root, synth, "length_greater_maximum_size")


def build_scorecard(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, rowwise: bool = False, materialize: bool = True
) -> DataFrame:
    """The ten scores of every campaign of one synthesis, without storing them.

    With ``materialize`` (the default) the reduced inputs are stored once in the shared folder,
    so each raw table is scanned once however many scores read it.
    """
    return campaign_scores(_inputs(spark, root, synth, materialize), None, rowwise)


def quality_scorecard(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, out: str | None = None
) -> DataFrame:
    """Score one whole synthesis, store the scorecard (replacing the last one) and return it.

    The card is written to ``out`` (by default a folder under the session's shared checkpoint
    folder) and read back, so the returned rows are exactly what was stored.
    """
    card = build_scorecard(spark, root, synth)
    path = out or job_dir(spark, "scorecard", f"synthesis_id={synth}")
    write_table(card, path)
    return spark.read.parquet(path).select("campaignid", *SCORE_COLUMNS)


def quality_scorecard_rowwise(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """The scorecard with score 5 tested per row against the row's own length total."""
    return build_scorecard(spark, root, synth, rowwise=True)


def _all_syntheses(spark: SparkSession, root: str) -> DataFrame:
    by = ["synthesis_id"]
    uploads = read_table(spark, root, "sample_metadata")
    return scorecard(
        latest_uploads(uploads, by),
        read_table(spark, root, "count_records"),
        read_table(spark, root, "length_records"),
        read_table(spark, root, "life_history"),
        by=by,
        materialize=True,
    )


def scorecard_all_syntheses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every synthesis separately in one plan and store one partition per synthesis.

    All keys carry ``synthesis_id``, so score 5's value set and every join stay within a
    synthesis; the result is written partitioned by synthesis and read back.
    """
    card = _all_syntheses(spark, root)
    path = out or job_dir(spark, "scorecard_all")
    # The card covers every synthesis, so the whole table is replaced: one that is gone must not stay.
    card.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("synthesis_id").parquet(path)
    scores = ", ".join(f"`{c}` double" for c in SCORE_COLUMNS)
    stored = spark.read.schema(f"synthesis_id string, campaignid string, {scores}").parquet(path)
    return stored.select("synthesis_id", "campaignid", *SCORE_COLUMNS)


def synthesis_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per synthesis: campaigns scored and the mean of each score over its finite values."""
    from reefscore.functions import is_finite

    card = _all_syntheses(spark, root)
    means = [F.avg(F.when(is_finite(c), F.col(c))).alias(f"mean_{c}") for c in SCORE_COLUMNS]
    return card.groupBy("synthesis_id").agg(F.count(F.lit(1)).alias("campaigns"), *means)


def score_trend_by_upload_month(spark: SparkSession, root: str) -> DataFrame:
    """Per synthesis and month with an upload, the score summary over the uploads received by the end of that month.

    Shows whether data quality improves as corrections arrive.  Later uploads never change an earlier month.
    """
    tables = (read_table(spark, root, name) for name in ("sample_metadata", "count_records", "length_records", "life_history"))
    return monthly_scores(*tables)


# Direction of each score: True when a low value is bad.
LOW_IS_WORSE = {
    "metadata_format": True,
    "metadata_matches_count": True,
    "metadata_matches_length": True,
    "count_matches_schema": True,
    "count_vs_length": True,
    "count_less_length": False,
    "count_greater_length": False,
    "count_less_length_large_bodied_carnivores": False,
    "count_greater_length_large_bodied_carnivores": False,
    "length_greater_maximum_size": False,
}


def worst_campaigns_by_score(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, k: int = 10
) -> DataFrame:
    """For each score, the ``k`` campaigns that score worst (ties by campaign id).

    The card is unpivoted to (score, campaign, value) and ranked in a window per score; null,
    NaN and the null campaign are left out.
    """
    from pyspark.sql import Window

    card = build_scorecard(spark, root, synth)
    stack = ", ".join(f"'{c}', `{c}`" for c in SCORE_COLUMNS)
    long = card.selectExpr("campaignid", f"stack({len(SCORE_COLUMNS)}, {stack}) as (score, value)")
    long = long.where(F.col("campaignid").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    low_first = F.create_map(*[x for c, low in LOW_IS_WORSE.items() for x in (F.lit(c), F.lit(low))])
    ordered = long.withColumn(
        "__key", F.when(low_first[F.col("score")], F.col("value")).otherwise(-F.col("value"))
    )
    w = Window.partitionBy("score").orderBy(F.col("__key").asc(), F.col("campaignid").asc())
    ranked = ordered.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("score", F.col("rank").cast("int"), "campaignid", "value")


def carnivore_maxn_by_sample(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per successful sample: how many carnivore taxa were seen and their summed MaxN.

    A sample's MaxN for a taxon is the greatest non-null count among its rows (repeats
    collapse); samples with no carnivores get zeros.
    """
    s = load_inputs(spark, root, synth)
    samples = s.metadata.where(F.coalesce(F.col("successful_count") == "TRUE", F.lit(False))).select(
        "sample_url", "campaignid"
    )
    carnivores = reconcile.carnivore_taxa(s.life_history)
    counts = natural_join(s.count, carnivores, "left_semi", survey.TAXON)
    maxn = counts.groupBy("sample_url", *survey.TAXON).agg(F.max("count").alias("maxn"))
    per_sample = maxn.groupBy("sample_url").agg(
        F.count_if(F.col("maxn") > 0).alias("carnivore_taxa"),
        F.coalesce(F.sum("maxn"), F.lit(0)).alias("carnivore_maxn"),
    )
    out = natural_join(samples, per_sample, "left", ["sample_url"])
    return out.select(
        "sample_url",
        "campaignid",
        F.coalesce(F.col("carnivore_taxa"), F.lit(0)).cast("bigint").alias("carnivore_taxa"),
        F.coalesce(F.col("carnivore_maxn"), F.lit(0)).cast("bigint").alias("carnivore_maxn"),
    )


# Jobs of this module that can be run by name.
JOB_NAMES = (
    "metadata_format",
    "metadata_matches_count",
    "metadata_matches_length",
    "count_matches_schema",
    "count_vs_length",
    "count_less_length",
    "count_greater_length",
    "count_less_length_large_bodied_carnivores",
    "count_greater_length_large_bodied_carnivores",
    "length_greater_maximum_size",
    "quality_scorecard",
    "quality_scorecard_rowwise",
    "scorecard_all_syntheses",
    "synthesis_score_summary",
    "score_trend_by_upload_month",
    "worst_campaigns_by_score",
    "carnivore_maxn_by_sample",
)
