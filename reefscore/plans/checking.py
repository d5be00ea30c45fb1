"""Jobs that check uploads and expose the intermediate tables behind the scores.

They answer "which rows?" questions: orphans, unknown taxa, repeated rows and uploads,
malformed values, and the rows each score counts against a campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefscore.functions import is_text, null_if, parse_decimal
from reefscore.functions.columns import DATE_TIME_PATTERN, null_if_sql
from reefscore.operators import reconcile, survey
from reefscore.operators.relational import natural_join
from reefscore.operators.survey import TAXON
from reefscore.sources import latest_uploads, load_inputs, read_table

DEFAULT_SYNTHESIS = "21"


def _metadata(spark: SparkSession, root: str, synth: str | None) -> DataFrame:
    return latest_uploads(read_table(spark, root, "sample_metadata", synth))


def _keyed(spark: SparkSession, root: str, synth: str):
    s = load_inputs(spark, root, synth)
    count = survey.attach_sample_keys(s.count, s.metadata)
    length = survey.attach_sample_keys(s.length, s.metadata, drop=["scientific_name"])
    return s, count, length


def conform_metadata(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Every metadata upload in typed form: numeric coordinates and depth, placeholders null."""
    return survey.conform_metadata(read_table(spark, root, "sample_metadata", synth))


def metadata_validation(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Each current metadata row labelled 'passed' or 'failed' against the metadata standard."""
    return survey.validate_metadata(_metadata(spark, root, synth)).select(
        "sample_url", "campaignid", "metadata_score"
    )


def campaign_metadata_pass_fail(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per campaign: failing, passing and total metadata rows, zeros where there are none."""
    return survey.campaign_pass_fail(_metadata(spark, root, synth))


def metadata_failure_reasons(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Failing metadata rows with one flag per metadata rule they break."""
    return survey.metadata_failure_reasons(_metadata(spark, root, synth))


def status_values(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """The protection status values in use, exactly as typed, with their row counts."""
    return _metadata(spark, root, synth).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def length_upload_status(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per campaign, whether lengths were never uploaded (every sample says 'No')."""
    return survey.length_upload_status(_metadata(spark, root, synth))


def attach_sample_keys_count(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Count rows keyed with their sample's campaign and sample code (orphans null)."""
    _, count, _ = _keyed(spark, root, synth)
    return count


def attach_sample_keys_length(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Length rows keyed with their sample's campaign and sample code, uploaded name dropped."""
    _, _, length = _keyed(spark, root, synth)
    return length


def stereo_maxn_rollup(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Fish per sample and taxon from length rows, 3D points included."""
    _, _, length = _keyed(spark, root, synth)
    return survey.length_rollup(length, False, "stereo_maxn")


def measured_length_rollup(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Measured fish per sample and taxon from length rows, 3D points left out."""
    _, _, length = _keyed(spark, root, synth)
    return survey.length_rollup(length, True, "number_length")


def campaign_totals(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per campaign, the score denominators: count rows, total MaxN, fish in length rows."""
    _, count, length = _keyed(spark, root, synth)
    return survey.campaign_totals(count, length)


def large_bodied_carnivores(spark: SparkSession, root: str) -> DataFrame:
    """The life-history taxa counted as large-bodied carnivores."""
    return survey.large_bodied_carnivores(read_table(spark, root, "life_history"))


def orphan_count_rows(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Count rows whose sample appears in no metadata upload of the synthesis."""
    uploads = read_table(spark, root, "sample_metadata", synth).select("sample_url")
    count = read_table(spark, root, "count_records", synth)
    return natural_join(count, uploads, "left_anti", ["sample_url"])


def orphan_length_rows(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Length rows whose sample appears in no metadata upload of the synthesis."""
    uploads = read_table(spark, root, "sample_metadata", synth).select("sample_url")
    length = read_table(spark, root, "length_records", synth).select(
        "sample_url", *TAXON, "length_mm", "number", "uploaded_at"
    )
    return natural_join(length, uploads, "left_anti", ["sample_url"])


def unknown_count_taxa(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per campaign, counted taxa missing from the life-history table, with their row counts."""
    s, count, _ = _keyed(spark, root, synth)
    known = s.life_history.select(*TAXON).distinct()
    per = count.groupBy("campaignid", *TAXON).agg(F.count(F.lit(1)).alias("rows"))
    return natural_join(per, known, "left_anti", TAXON)


def count_length_mismatch_rows(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """The rows score 5 counts as errors: counts found nowhere among the length totals."""
    s, count, length = _keyed(spark, root, synth)
    kept = reconcile.counts_with_totals(count, length, s.metadata)
    rejected = reconcile.rejected_counts(kept, count, s.metadata)
    return natural_join(kept, rejected, "left_semi", ["count"]).select(
        "campaignid", "sample", "sample_url", *TAXON, "count", "stereo_maxn"
    )


def sample_taxon_reconciliation(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per sample and taxon of successful samples: measured fish against MaxN."""
    s, count, length = _keyed(spark, root, synth)
    rows = reconcile.reconciliation_rows(count, length, s.metadata)
    return rows.select(
        "campaignid",
        "sample",
        *TAXON,
        "number_length",
        "count",
        (F.col("number_length") - F.col("count")).alias("difference"),
    )


def oversized_length_rows(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Length rows longer than ten times their taxon's maximum length in cm.

    A row listed against two life-history rows of its taxon and code appears once per row.
    """
    s, _, length = _keyed(spark, root, synth)
    lookup = survey.life_history_lookup(s.life_history)
    joined = natural_join(length, lookup, "inner", [*TAXON, "caab_code"])
    return joined.where(F.col("length_mm") > F.col("length_max_cm") * 10).select(
        "campaignid",
        "sample",
        "sample_url",
        *TAXON,
        "length_mm",
        "number",
        (F.col("length_max_cm") * 10).alias("length_max_mm"),
    )


def length_taxon_code_mismatch(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Length rows of a listed taxon whose taxon code matches none of that taxon's rows."""
    life = survey.life_history_lookup(read_table(spark, root, "life_history"))
    taxa = life.select(*TAXON).distinct()
    codes = life.select(*TAXON, "caab_code").distinct()
    length = read_table(spark, root, "length_records", synth).select(
        "sample_url", *TAXON, "caab_code", "length_mm", "number"
    )
    listed = natural_join(length, taxa, "left_semi", TAXON)
    return natural_join(listed, codes, "left_anti", [*TAXON, "caab_code"])


def duplicate_coordinates_within_campaign(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS
) -> DataFrame:
    """Deployments of a campaign sharing exactly the same parsed coordinates."""
    metadata = _metadata(spark, root, synth).select(
        "campaignid",
        "sample_url",
        parse_decimal("latitude_dd").alias("latitude_dd"),
        parse_decimal("longitude_dd").alias("longitude_dd"),
    )
    located = metadata.where(F.col("latitude_dd").isNotNull() & F.col("longitude_dd").isNotNull())
    groups = located.groupBy("campaignid", "latitude_dd", "longitude_dd").agg(
        F.count(F.lit(1)).alias("samples"), F.array_sort(F.collect_list("sample_url")).alias("sample_urls")
    )
    return groups.where(F.col("samples") >= 2)


def malformed_date_times(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Metadata rows whose deployment time is not YYYY-MM-DDThh:mm:ss with 'Z' or an offset."""
    metadata = _metadata(spark, root, synth)
    text = F.col("date_time")
    real_date = F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")).isNotNull()
    well_formed = F.coalesce(text.rlike(DATE_TIME_PATTERN) & real_date, F.lit(False))
    return metadata.where(text.isNotNull() & ~well_formed).select("sample_url", "campaignid", "date_time")


def life_history_repeated_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Taxa listed more than once in life history, with how many distinct versions."""
    life = read_table(spark, root, "life_history")
    per_version = life.groupBy(*life.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_taxon = per_version.groupBy(*TAXON).agg(
        F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_taxon.where(F.col("rows") >= 2)


def metadata_repeated_uploads(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Samples uploaded more than once: uploads, distinct upload times, first and last."""
    uploads = read_table(spark, root, "sample_metadata", synth)
    per = uploads.groupBy("sample_url").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_distinct("uploaded_at").alias("versions"),
        F.min("uploaded_at").alias("first_upload"),
        F.max("uploaded_at").alias("last_upload"),
    )
    return per.where(F.col("uploads") >= 2)


def repeated_count_rows(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Sample and taxon pairs with more than one count row."""
    count = read_table(spark, root, "count_records", synth)
    per = count.groupBy("sample_url", *TAXON).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("count").alias("distinct_counts")
    )
    return per.where(F.col("rows") >= 2)


def late_fact_uploads(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, days: int = 180
) -> DataFrame:
    """Per campaign, count and length rows uploaded over ``days`` after their sample's first.

    The first upload per sample is an aggregation over both facts; it is keyed to the campaign
    once per sample, then joined back to the fact rows, which are flagged and counted, never
    dropped from the source.
    """
    metadata = _metadata(spark, root, synth)
    facts = (
        read_table(spark, root, "count_records", synth)
        .select("sample_url", "uploaded_at", F.lit(True).alias("is_count"))
        .unionByName(
            read_table(spark, root, "length_records", synth).select(
                "sample_url", "uploaded_at", F.lit(False).alias("is_count")
            )
        )
    )
    first = facts.groupBy("sample_url").agg(F.min("uploaded_at").alias("__first"))
    first = natural_join(first, metadata.select("sample_url", "campaignid"), "left", ["sample_url"])
    flagged = natural_join(facts, first, "inner", ["sample_url"])
    late = flagged.where(F.unix_micros("uploaded_at") - F.unix_micros("__first") > days * 86_400_000_000)
    return late.groupBy("campaignid").agg(
        F.count_if(F.col("is_count")).alias("late_count_rows"),
        F.count_if(~F.col("is_count")).alias("late_length_rows"),
        F.max("uploaded_at").alias("latest_upload"),
    )



def campaign_observer_workload(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per campaign and annotator: samples counted and measured, count rows and fish measured.

    A sample counts towards its ``observer_count`` when ``successful_count`` is exactly 'TRUE',
    and towards its ``observer_length`` when ``successful_length`` is; 'Unknown' is no name, so
    it joins the null observer.  Facts are reduced to one row per sample before they meet the
    metadata, then the two roles are stacked and summed per campaign and observer.
    """
    metadata = _metadata(spark, root, synth)
    counts = read_table(spark, root, "count_records", synth).groupBy("sample_url").agg(
        F.count(F.lit(1)).alias("count_rows")
    )
    fish = (
        read_table(spark, root, "length_records", synth)
        .where(F.col("length_mm").isNotNull())
        .groupBy("sample_url")
        .agg(F.coalesce(F.sum("number"), F.lit(0)).alias("measured_fish"))
    )
    samples = natural_join(natural_join(metadata, counts, "left", ["sample_url"]), fish, "left", ["sample_url"])
    roles = samples.selectExpr(
        "campaignid",
        f"{null_if_sql('observer_count', 'Unknown')} AS observer",
        "CAST(coalesce(successful_count = 'TRUE', false) AS INT) AS counted",
        "CASE WHEN successful_count = 'TRUE' THEN coalesce(count_rows, 0) ELSE 0 END AS count_rows",
        "0 AS measured",
        "CAST(0 AS BIGINT) AS measured_fish",
    ).unionByName(
        samples.selectExpr(
            "campaignid",
            f"{null_if_sql('observer_length', 'Unknown')} AS observer",
            "0 AS counted",
            "CAST(0 AS BIGINT) AS count_rows",
            "CAST(coalesce(successful_length = 'TRUE', false) AS INT) AS measured",
            "CASE WHEN successful_length = 'TRUE' THEN coalesce(measured_fish, 0) ELSE 0 END AS measured_fish",
        )
    )
    per = roles.groupBy("campaignid", "observer").agg(
        F.sum("counted").cast("bigint").alias("samples_counted"),
        F.sum("count_rows").cast("bigint").alias("count_rows"),
        F.sum("measured").cast("bigint").alias("samples_measured"),
        F.sum("measured_fish").cast("bigint").alias("measured_fish"),
    )
    return per.where((F.col("samples_counted") > 0) | (F.col("samples_measured") > 0))


def length_outliers_by_taxon(
    spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS, factor: float = 5.0, accuracy: int = 10000
) -> DataFrame:
    """Measured lengths more than ``factor`` times above or below their taxon's median length.

    Catches unit slips (centimetres typed as millimetres and back) that the maximum-size score
    misses below the maximum.  The median comes from a mergeable quantile sketch per taxon, so
    the hot schooling taxon is summarised map-side; medians then meet each taxon's distinct lengths,
    and only the outlying lengths are looked up among the rows.
    """
    length = read_table(spark, root, "length_records", synth).where(
        F.col("length_mm").isNotNull() & ~F.isnan("length_mm")
    )
    medians = length.groupBy(*TAXON).agg(
        F.percentile_approx("length_mm", 0.5, accuracy).alias("taxon_median_mm")
    )
    lengths = natural_join(length.select(*TAXON, "length_mm").distinct(), medians, "inner", TAXON)
    ratio = F.col("length_mm") / F.col("taxon_median_mm")
    outliers = lengths.where(
        (F.col("taxon_median_mm") > 0) & ((ratio > F.lit(factor)) | (ratio < F.lit(1.0 / factor)))
    )
    out = natural_join(length, outliers, "inner", [*TAXON, "length_mm"])
    return out.select("sample_url", *TAXON, "length_mm", "number", "taxon_median_mm")


def campaign_observer_disagreement(spark: SparkSession, root: str, synth: str = DEFAULT_SYNTHESIS) -> DataFrame:
    """Per campaign and annotator, the share of their count rows that score 5 rejects.

    Shows whose counts need review.  The annotator is the sample's ``observer_count``, null when
    'Unknown'; orphans have neither campaign nor annotator.  The share is null for a campaign
    whose lengths were never uploaded, as its score 5 is.
    """
    s, count, length = _keyed(spark, root, synth)
    rejected = reconcile.rejected_counts(reconcile.counts_with_totals(count, length, s.metadata), count, s.metadata)
    who = s.metadata.select(
        F.col("sample_url").alias("__url"),
        null_if("observer_count", "Unknown").alias("annotator"),
        is_text("successful_length", "TRUE").alias("measured"),
    )
    tallies = (
        count.join(who, count["sample_url"] == who["__url"], "left")
        .groupBy("campaignid", "annotator", "measured", "count")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tallies = natural_join(tallies, rejected.withColumn("rejected", F.lit(True)), "left", ["count"])
    per = tallies.groupBy("campaignid", "annotator").agg(
        F.sum("n").alias("count_rows"),
        F.coalesce(F.sum(F.when(F.col("measured") & F.col("rejected"), F.col("n"))), F.lit(0)).alias("rejected_rows"),
    )
    masked = natural_join(per, survey.length_upload_status(s.metadata), "left", ["campaignid"])
    share = F.lit(100.0) * F.col("rejected_rows") / F.col("count_rows")
    return masked.select(
        "campaignid",
        "annotator",
        "count_rows",
        "rejected_rows",
        F.when(~F.coalesce("length_not_uploaded", F.lit(False)), share).alias("rejected_percent"),
    )


# Jobs of this module that can be run by name.
JOB_NAMES = (
    "conform_metadata",
    "metadata_validation",
    "campaign_metadata_pass_fail",
    "metadata_failure_reasons",
    "status_values",
    "length_upload_status",
    "attach_sample_keys_count",
    "attach_sample_keys_length",
    "stereo_maxn_rollup",
    "measured_length_rollup",
    "campaign_totals",
    "large_bodied_carnivores",
    "orphan_count_rows",
    "orphan_length_rows",
    "unknown_count_taxa",
    "count_length_mismatch_rows",
    "sample_taxon_reconciliation",
    "oversized_length_rows",
    "length_taxon_code_mismatch",
    "duplicate_coordinates_within_campaign",
    "malformed_date_times",
    "life_history_repeated_taxa",
    "metadata_repeated_uploads",
    "repeated_count_rows",
    "late_fact_uploads",
    "campaign_observer_workload",
    "length_outliers_by_taxon",
    "campaign_observer_disagreement",
)
