"""Scorecards as they stood at the end of every month, from one pass over the uploads.

A row holds from the month of its upload until a correction replaces it, so instead of scoring every month anew,
rows carry the months [start, stop) in which they count.  What the scores add up changes only where an interval
starts or stops: those changes are summed per campaign and month, and running totals give each month's state.

Months are numbered from year 0 on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefscore.functions import is_finite
from reefscore.functions.columns import code_sql, percent_sql
from reefscore.operators.relational import natural_join
from reefscore.operators.survey import TAXON, carnivore_sql, metadata_failed_sql
from reefscore.sources.schemas import SCORE_COLUMNS
from reefscore.sources.workspace import materialize

#: The month after all others.
NEVER = 1_000_000
MONTH = "year(uploaded_at) * 12 + month(uploaded_at) - 1"
SYNTHESIS = ["synthesis_id"]
CAMPAIGN = [*SYNTHESIS, "campaignid"]
SAMPLE = [*CAMPAIGN, "sample"]


def accumulate(timed: DataFrame, keys: Sequence[str], values: Sequence[str], from_start: bool = False, rare: bool = False) -> DataFrame:
    """Totals of ``values`` per ``keys`` over time, from rows that count in the months [start, stop).

    Returns (*keys, start, stop, *values), one row for each stretch of months without a change.  With
    ``from_start`` the first stretch begins at month 0, with totals of zero.  With ``rare`` keys, which few
    rows share, rows are dealt out by key once instead of being summed by month before that.
    """
    changes = timed.select(*keys, F.col("start").alias("month"), *values)
    changes = changes.union(timed.where(F.col("stop") < NEVER).select(*keys, "stop", *[-F.col(v) for v in values]))
    if rare:
        changes = changes.repartition(*keys)
    monthly = changes.groupBy(*keys, "month").agg(*[F.sum(v).alias(v) for v in values])
    ordered = f"(PARTITION BY {', '.join(keys)} ORDER BY month"
    totals = monthly.selectExpr(
        *keys, "month AS start", f"lead(month, 1, {NEVER}) OVER {ordered}) AS stop", *[f"sum({v}) OVER {ordered} ROWS UNBOUNDED PRECEDING) AS {v}" for v in values],
        f"row_number() OVER {ordered}) = 1 AS first",
    )
    if not from_start:
        return totals.drop("first")
    own = f"struct(start, stop, {', '.join(values)})"
    before = f"struct(0 AS start, start AS stop, {', '.join(f'0L AS {v}' for v in values)})"
    return totals.selectExpr(*keys, f"inline(IF(first AND start > 0, array({before}, {own}), array({own})))")


def overlapping(a: DataFrame, b: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows of equal ``keys`` (null matching null) over the months in which both count."""
    equal = {k: "<=>" if a.schema[k].nullable or b.schema[k].nullable else "=" for k in keys}
    same = " AND ".join([*(f"a.`{k}` {sign} b.`{k}`" for k, sign in equal.items()), "a.start < b.stop", "b.start < a.stop"])
    joined = a.alias("a").join(b.alias("b"), F.expr(same), how)
    return joined.selectExpr(
        *[f"a.`{c}`" for c in a.columns if c not in ("start", "stop")], *[f"b.`{c}`" for c in b.columns if c not in (*keys, *a.columns)],
        "greatest(a.start, b.start) AS start", "least(a.stop, b.stop) AS stop",
    )


def metadata_versions(uploads: DataFrame) -> DataFrame:
    """Each sample's metadata as it stood, with the months it stood for."""
    state = f"""struct(campaignid, sample, ({metadata_failed_sql()}) AS failed, coalesce(successful_length = 'TRUE', false) AS lengths_ok,
      coalesce(successful_count = 'TRUE', false) AS counts_ok, coalesce(successful_length = 'No', false) AS never_measured)"""
    monthly = uploads.groupBy("synthesis_id", "sample_url", F.expr(MONTH).alias("start")).agg(F.expr(f"max_by({state}, uploaded_at) AS state"))
    stop = f"lead(start, 1, {NEVER}) OVER (PARTITION BY synthesis_id, sample_url ORDER BY start) AS stop"
    return monthly.selectExpr("synthesis_id", "sample_url", "state.*", "start", stop)


def keyed_over_time(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Facts (with the ``start`` of their upload) under each version of their sample's metadata; without any, as orphans."""
    before = versions.groupBy("synthesis_id", "sample_url").agg(F.min("start").alias("stop")).withColumn("start", F.lit(0))
    states = versions.drop("failed", "never_measured").unionByName(before, allowMissingColumns=True)
    keyed = overlapping(facts.withColumn("stop", F.lit(NEVER)), states, ["synthesis_id", "sample_url"], "left")
    return keyed.fillna(False, ["lengths_ok", "counts_ok"])


def timed_counts(count: DataFrame, life_history: DataFrame, versions: DataFrame) -> DataFrame:
    """Count rows, equal ones merged to ``n``.

    They are dealt out by sample, so that what is later summed per sample is mostly summed before it is shuffled.
    """
    carnivores = life_history.where(carnivore_sql()).select(*TAXON, F.lit(True).alias("carnivore")).distinct()
    listed = life_history.select(*TAXON, F.lit(True).alias("listed")).distinct()
    merged = count.repartition("synthesis_id", "sample_url").groupBy("synthesis_id", "sample_url", *TAXON, F.col("count").alias("maxn"), F.expr(MONTH).alias("start")).agg(F.count(F.lit(1)).alias("n"))
    flagged = natural_join(natural_join(merged, carnivores, "left", TAXON), listed, "left", TAXON).fillna(False, ["carnivore", "listed"])
    return keyed_over_time(flagged, versions)


LENGTHS = {
    "length_rows": "count(1)",
    "numbered": "count(number)",
    "fish": "coalesce(sum(number), 0)",
    "measured": "count(length_mm)",
    "measured_unnumbered": "count_if(length_mm IS NOT NULL AND number IS NULL)",
    "measured_fish": "coalesce(sum(CASE WHEN length_mm IS NOT NULL THEN number END), 0)",
    "over_unnumbered": "count_if(over > 0 AND number IS NULL)",
    "over_fish": "coalesce(sum(CASE WHEN over > 0 THEN number * over END), 0)",
}


def timed_lengths(length: DataFrame, life_history: DataFrame, versions: DataFrame) -> DataFrame:
    """Length rows summed per sample, taxon and month of upload, dealt out by sample as counts are."""
    maxima = life_history.groupBy(*TAXON, F.expr(code_sql("caab_code")).alias("caab_code")).agg(F.collect_list("length_max_cm").alias("maxima"))
    rows = natural_join(length, maxima, "left", [*TAXON, "caab_code"]).withColumn(
        "over", F.expr("CASE WHEN maxima IS NULL THEN 0 ELSE size(filter(maxima, x -> length_mm > x * 10)) END")
    )
    merged = rows.repartition("synthesis_id", "sample_url").groupBy("synthesis_id", "sample_url", *TAXON, F.expr(MONTH).alias("start")).agg(*[F.expr(f"{sql} AS {name}") for name, sql in LENGTHS.items()])
    return keyed_over_time(merged, versions)


def _flagged(df: DataFrame, **flags: str) -> DataFrame:
    """One for every row of ``df`` that meets each of ``flags``, as timed rows per campaign."""
    return df.selectExpr(*CAMPAIGN, "start", "stop", *[f"CAST({sql} AS BIGINT) AS {name}" for name, sql in flags.items()])


def campaign_changes(versions: DataFrame, counts: DataFrame, lengths: DataFrame) -> tuple[DataFrame, list[str]]:
    """Timed rows per campaign of everything that the scores add up, and the names of these measures."""
    ones = lambda df, name: df.select(*SAMPLE, "start", "stop", F.lit(1).cast("long").alias(name))
    parts = [versions.selectExpr(
        *CAMPAIGN, "start", "stop", "1L AS samples", "CAST(NOT failed AS BIGINT) AS passed", "CAST(never_measured AS BIGINT) AS never_measured"
    )]
    # Scores 2 and 3: distinct sample keys among the facts, and those that the metadata has.
    pairs = ones(counts, "c").unionByName(ones(lengths, "l"), True).unionByName(ones(versions, "m"), True).fillna(0, ["c", "l", "m"])
    parts.append(_flagged(
        accumulate(pairs, SAMPLE, ["c", "l", "m"]),
        count_keys="c > 0", count_keys_known="c > 0 AND m > 0", length_keys="l > 0", length_keys_known="l > 0 AND m > 0",
    ))
    # Score 4: distinct taxa.
    taxa = accumulate(counts.select(*CAMPAIGN, *TAXON, "listed", "start", "stop", "n"), [*CAMPAIGN, *TAXON, "listed"], ["n"])
    parts.append(_flagged(taxa, taxa="n > 0", taxa_listed="n > 0 AND listed"))
    # Score 10.
    parts.append(lengths.select(*CAMPAIGN, "start", "stop", "length_rows", "numbered", "fish", "over_unnumbered", "over_fish"))
    # Scores 5 to 9: counts beside the lengths of the same sample and taxon, where lengths were uploaded.
    measures = ["length_rows", "numbered", "fish", "measured", "measured_unnumbered", "measured_fish"]
    # As one struct, in which null equals null, the keys are joined where they were summed.
    key = F.struct(*SAMPLE, *TAXON).alias("key")
    totals = accumulate(lengths.select(key, "start", "stop", *measures), ["key"], measures, from_start=True, rare=True)
    measured = counts.where("lengths_ok").select(key, *CAMPAIGN, "maxn", "n", "carnivore", "counts_ok", "start", "stop")
    beside = materialize(overlapping(measured, totals, ["key"], "left").selectExpr(
        *CAMPAIGN, "maxn", "n", "carnivore", "start", "stop",
        "CASE WHEN length_rows > 0 AND length_rows = numbered THEN fish END AS stereo_maxn",
        "CASE WHEN counts_ok AND measured > 0 AND measured_unnumbered = 0 THEN measured_fish - maxn END AS beyond",
    ), "counts-beside-lengths")
    counted = {"rows": "n", "uncounted": "IF(maxn IS NULL, n, 0)", "maxn": "coalesce(n * maxn, 0)"}
    counted |= {f"carnivore_{name}": f"IF(carnivore, {sql}, 0)" for name, sql in counted.items()}
    parts.append(counts.selectExpr(*CAMPAIGN, "start", "stop", *[f"{sql} AS {name}" for name, sql in counted.items()]))
    extra = {"extra_lengths": "coalesce(n * greatest(beyond, 0), 0)", "extra_counts": "coalesce(n * greatest(-beyond, 0), 0)"}
    extra |= {f"carnivore_{name}": f"IF(carnivore, {sql}, 0)" for name, sql in extra.items()}
    parts.append(beside.selectExpr(*CAMPAIGN, "start", "stop", *[f"{sql} AS {name}" for name, sql in extra.items()]))
    # Score 5: a count is accepted while any sample of the synthesis has that total; one without counts accepts null.
    first = counts.groupBy("synthesis_id", "sample_url").agg(F.min("start").alias("counted_from"))
    empty = natural_join(versions.where("lengths_ok"), first, "left", ["synthesis_id", "sample_url"]).selectExpr(
        "synthesis_id", "CAST(NULL AS BIGINT) AS maxn", "start", f"least(stop, coalesce(counted_from, {NEVER})) AS stop"
    ).where("start < stop")
    accepted = beside.selectExpr("synthesis_id", "stereo_maxn AS maxn", "start", "stop").union(empty).withColumn("n", F.lit(1).cast("long"))
    accepted = accumulate(accepted, ["synthesis_id", "maxn"], ["n"]).where("n > 0").drop("n")
    tallies = accumulate(counts.where("lengths_ok"), [*CAMPAIGN, "maxn"], ["n"]).where("n > 0")
    parts.append(tallies.select(*CAMPAIGN, "start", "stop", F.col("n").alias("errors")))
    parts.append(overlapping(tallies, accepted, ["synthesis_id", "maxn"]).select(*CAMPAIGN, "start", "stop", (-F.col("n")).alias("errors")))
    names = list(dict.fromkeys(c for p in parts for c in p.columns if c not in (*CAMPAIGN, "start", "stop")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    return every.fillna(0, names), names


def _beside_lengths(num: str, den: str) -> str:
    return f"CASE WHEN never_measured < samples AND `rows` > 0 THEN {percent_sql(num, den)} END"


def _carnivores(num: str) -> str:
    return f"CASE WHEN carnivore_rows > 0 THEN {_beside_lengths(num, 'IF(carnivore_uncounted = 0, carnivore_maxn, NULL)')} END"


#: Every score from the running totals of a campaign.
SCORES = {
    "metadata_format": percent_sql("passed", "samples"),
    "metadata_matches_count": f"CASE WHEN count_keys > 0 THEN {percent_sql('count_keys_known', 'count_keys')} END",
    "metadata_matches_length": f"CASE WHEN length_keys > 0 THEN {percent_sql('length_keys_known', 'length_keys')} END",
    "count_matches_schema": f"CASE WHEN taxa > 0 THEN {percent_sql('taxa_listed', 'taxa')} END",
    "count_vs_length": _beside_lengths("`rows` - errors", "`rows`"),
    "count_less_length": _beside_lengths("extra_lengths", "IF(uncounted = 0, maxn, NULL)"),
    "count_greater_length": _beside_lengths("extra_counts", "IF(uncounted = 0, maxn, NULL)"),
    "count_less_length_large_bodied_carnivores": _carnivores("carnivore_extra_lengths"),
    "count_greater_length_large_bodied_carnivores": _carnivores("carnivore_extra_counts"),
    "length_greater_maximum_size": f"CASE WHEN length_rows > 0 THEN {percent_sql('IF(over_unnumbered = 0, over_fish, NULL)', 'IF(length_rows = numbered, fish, NULL)')} END",
}


def monthly_scores(metadata: DataFrame, count: DataFrame, length: DataFrame, life_history: DataFrame) -> DataFrame:
    """Per synthesis and month with an upload, the campaigns scored and the mean of each score over its finite values."""
    versions = materialize(metadata_versions(metadata), "metadata-versions")
    counts = materialize(timed_counts(count, life_history, versions), "timed-counts")
    lengths = materialize(timed_lengths(length, life_history, versions), "timed-lengths")
    changes, measures = campaign_changes(versions, counts, lengths)
    states = accumulate(changes, CAMPAIGN, measures).where("samples > 0")
    months = versions.select(*SYNTHESIS, "start").union(metadata.select(*SYNTHESIS, F.expr(MONTH)))
    months = months.union(count.select(*SYNTHESIS, F.expr(MONTH))).union(length.select(*SYNTHESIS, F.expr(MONTH))).distinct()
    months = months.selectExpr(*SYNTHESIS, "start AS month_number")
    last = months.groupBy(*SYNTHESIS).agg(F.max("month_number").alias("last"))
    card = natural_join(states, last, "inner", SYNTHESIS).selectExpr(
        *SYNTHESIS, "explode(sequence(start, least(stop - 1, last))) AS month_number", *[f"{SCORES[c]} AS {c}" for c in SCORE_COLUMNS]
    )
    means = [F.avg(F.when(is_finite(c), F.col(c))).alias(f"mean_{c}") for c in SCORE_COLUMNS]
    monthly = card.groupBy(*SYNTHESIS, "month_number").agg(F.count(F.lit(1)).alias("campaigns"), *means)
    return natural_join(months, monthly, "left", [*SYNTHESIS, "month_number"]).selectExpr(
        *SYNTHESIS, "make_date(month_number DIV 12, month_number % 12 + 1, 1) AS month", "coalesce(campaigns, 0) AS campaigns", *[f"mean_{c}" for c in SCORE_COLUMNS]
    )
