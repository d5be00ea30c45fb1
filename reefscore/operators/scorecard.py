"""The campaign scorecard: ten quality scores side by side, one row per campaign.

The scores are computed from three reduced inputs:

* ``meta``: the current metadata, one row per sample;
* ``ck``: count rows keyed to their sample (campaign, sample code, success flags) and flagged
  when their taxon is a large-bodied carnivore;
* ``lk``: length rows pre-aggregated per sample and taxon before they meet the metadata,
  carrying every measure the scores need (fish, measured fish, fish over the taxon's maximum)
  together with tallies of null ``number`` values, so sums can turn null exactly as a sum over
  the raw rows would.

Pre-aggregating the length table, the largest, before its join means the join and every later
shuffle move one row per sample and taxon instead of one per fish.  Only counts of samples whose
lengths were uploaded need their length totals, so orphans (which share one null campaign and
sample, a potential hot key) and unsuccessful samples bypass the count-to-length join.  For the
full scorecard the three inputs are written once as Parquet to the shared checkpoint folder, so
each raw table is scanned once and the final plan reads only reduced data; the returned card is
still lazy.

``by`` is empty to score one synthesis, or ``["synthesis_id"]`` to score every synthesis in
one plan: every join and grouping then carries the synthesis, so score 5's value set and all
denominators stay within a synthesis.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reefscore.functions.columns import code_sql, percent_sql
from reefscore.operators.survey import carnivore_sql, metadata_failed_sql
from reefscore.sources.schemas import SCORE_COLUMNS
from reefscore.sources.workspace import materialize as materialize_table

CODE_SQL = code_sql("caab_code")

TAXON_EQ = "{a}.family <=> {b}.family AND {a}.genus <=> {b}.genus AND {a}.species <=> {b}.species"


def _by(by: Sequence[str], alias: str | None = None) -> str:
    return "".join(f"{alias + '.' if alias else ''}{c}, " for c in by)


def _by_eq(by: Sequence[str], a: str, b: str) -> str:
    return "".join(f"{a}.{c} <=> {b}.{c} AND " for c in by)


def _taxon_eq(a: str, b: str) -> str:
    return TAXON_EQ.format(a=a, b=b)


@dataclass
class ScoreInputs:
    """The reduced inputs of the scores (see the module docstring)."""

    meta: DataFrame
    ck: DataFrame
    lk: DataFrame
    life_history: DataFrame
    by: tuple[str, ...]


def keyed_counts_sql(by: Sequence[str]) -> str:
    return f"""
WITH carn AS (
  SELECT DISTINCT family, genus, species, true AS is_carnivore FROM {{lh}} WHERE {carnivore_sql()}
)
SELECT {_by(by, 'c')}c.sample_url, c.family, c.genus, c.species, c.`count`,
  m.campaignid, m.sample,
  coalesce(m.successful_length = 'TRUE', false) AS sl,
  coalesce(m.successful_count = 'TRUE', false) AS sc,
  coalesce(k.is_carnivore, false) AS carn
FROM {{cnt}} c
LEFT JOIN {{meta}} m ON {_by_eq(by, 'c', 'm')}c.sample_url = m.sample_url
LEFT JOIN carn k ON {_taxon_eq('c', 'k')}
"""


def keyed_lengths_sql(by: Sequence[str], parts: int) -> str:
    """Length rows summed per sample and taxon, keyed to their sample.

    Rows are dealt out by sample once, under a struct in which null equals null: both the sums and the
    join with the metadata then find them in place.  As ``parts`` is given, Spark does not merge the parts
    into larger ones, which would take a task much more memory.
    """
    sample = f"struct({_by(by)}sample_url)"
    return f"""
WITH maxima AS (
  SELECT family, genus, species, {CODE_SQL} AS caab_code, collect_list(length_max_cm) AS maxima
  FROM {{lh}} GROUP BY family, genus, species, {CODE_SQL}
),
rows AS (
  SELECT /*+ REPARTITION({parts}, k) */ struct({_by(by, 'l')}l.sample_url) AS k, l.family, l.genus, l.species, l.number,
    l.length_mm IS NOT NULL AS measured,
    CASE WHEN h.maxima IS NULL THEN 0 ELSE size(filter(h.maxima, x -> l.length_mm > x * 10)) END AS over
  FROM {{len}} l
  LEFT JOIN maxima h ON {_taxon_eq('l', 'h')} AND l.caab_code <=> h.caab_code
),
per_sample AS (
  SELECT k, family, genus, species,
    count(1) AS n_rows,
    count(number) AS n_numbered,
    sum(number) AS fish,
    count_if(measured) AS n_measured,
    count_if(measured AND number IS NULL) AS n_measured_unnumbered,
    sum(CASE WHEN measured THEN number END) AS measured_fish,
    count_if(over > 0 AND number IS NULL) AS n_over_unnumbered,
    sum(CASE WHEN over > 0 THEN number * over END) AS over_fish
  FROM rows GROUP BY k, family, genus, species
)
SELECT {_by(by, 'p.k')}p.k.sample_url, p.family, p.genus, p.species, p.n_rows, p.n_numbered, p.fish,
  p.n_measured, p.n_measured_unnumbered, p.measured_fish, p.n_over_unnumbered, p.over_fish,
  m.campaignid, m.sample
FROM per_sample p
LEFT JOIN (SELECT {sample} AS k, campaignid, sample FROM {{meta}} WHERE sample_url IS NOT NULL) m ON p.k = m.k
"""


def score_inputs(
    metadata: DataFrame,
    count: DataFrame,
    length: DataFrame,
    life_history: DataFrame,
    by: Sequence[str] = (),
    materialize: bool = False,
) -> ScoreInputs:
    """Build the reduced inputs; with ``materialize`` store them once in the shared folder.

    ``metadata`` holds one current row per sample (see ``latest_uploads``); ``count`` and
    ``length`` are raw uploads.
    """
    spark = metadata.sparkSession
    meta = materialize_table(metadata, "meta") if materialize else metadata
    frames = {"meta": meta, "cnt": count, "len": length, "lh": life_history}
    ck = spark.sql(keyed_counts_sql(by), **frames)
    lk = spark.sql(keyed_lengths_sql(by, int(spark.conf.get("spark.sql.shuffle.partitions"))), **frames)
    if materialize:
        ck, lk = materialize_table(ck, "ck"), materialize_table(lk, "lk")
    return ScoreInputs(meta, ck, lk, life_history, tuple(by))


def scores_sql(by: Sequence[str], rowwise: bool, final: str) -> str:
    """The score CTEs over ``meta``, ``ck``, ``lk`` and ``lh``, then ``final``.

    Counts meet their length totals on one struct, in which null equals null, so the totals are joined
    where they were summed.  ``j`` tallies the outcome; all that read it keep its rows whole (``sl`` is
    tested in sums, not in WHERE), which lets Spark compute it once.
    """
    b = _by(by)
    key = f"struct({b}campaignid, sample, family, genus, species)"
    pct = percent_sql
    errors = "t.rowwise_errors" if rowwise else "e.errors"
    carn_rows = "t.carn_rows > 0"
    return f"""
WITH
checked AS (SELECT {b}campaignid, ({metadata_failed_sql()}) AS failed FROM {{meta}}),
format_score AS (
  SELECT {b}campaignid, {pct('count_if(NOT failed)', 'count(1)')} AS metadata_format
  FROM checked GROUP BY {b}campaignid
),
known_pairs AS (SELECT DISTINCT {b}campaignid, sample, true AS known FROM {{meta}}),
count_key_score AS (
  SELECT {_by(by, 'p')}p.campaignid, {pct('count(q.known)', 'count(1)')} AS metadata_matches_count
  FROM (SELECT DISTINCT {b}campaignid, sample FROM {{ck}}) p
  LEFT JOIN known_pairs q ON {_by_eq(by, 'p', 'q')}p.campaignid <=> q.campaignid AND p.sample <=> q.sample
  GROUP BY {_by(by, 'p')}p.campaignid
),
length_key_score AS (
  SELECT {_by(by, 'p')}p.campaignid, {pct('count(q.known)', 'count(1)')} AS metadata_matches_length
  FROM (SELECT DISTINCT {b}campaignid, sample FROM {{lk}}) p
  LEFT JOIN known_pairs q ON {_by_eq(by, 'p', 'q')}p.campaignid <=> q.campaignid AND p.sample <=> q.sample
  GROUP BY {_by(by, 'p')}p.campaignid
),
schema_score AS (
  SELECT {_by(by, 'p')}p.campaignid, {pct('count(q.known)', 'count(1)')} AS count_matches_schema
  FROM (SELECT DISTINCT {b}campaignid, family, genus, species FROM {{ck}}) p
  LEFT JOIN (SELECT DISTINCT family, genus, species, true AS known FROM {{lh}}) q ON {_taxon_eq('p', 'q')}
  GROUP BY {_by(by, 'p')}p.campaignid
),
size_score AS (
  SELECT {b}campaignid,
    {pct('CASE WHEN sum(n_over_unnumbered) = 0 THEN coalesce(sum(over_fish), 0) END',
         'CASE WHEN sum(n_rows) = sum(n_numbered) THEN sum(fish) END')} AS length_greater_maximum_size
  FROM {{lk}} GROUP BY {b}campaignid
),
mask AS (
  SELECT {b}campaignid, bool_and(coalesce(successful_length = 'No', false)) AS masked
  FROM {{meta}} GROUP BY {b}campaignid
),
rollup AS (
  SELECT k,
    CASE WHEN sum(n_rows) = sum(n_numbered) THEN sum(fish) END AS stereo_maxn,
    sum(n_measured) > 0 AS measured,
    CASE WHEN sum(n_measured_unnumbered) = 0 THEN sum(measured_fish) END AS number_length
  FROM (SELECT *, {key} AS k FROM {{lk}}) GROUP BY k
),
beside AS (
  SELECT {_by(by, 'c.k')}c.k.campaignid, c.`count`, true AS sl, c.sc, c.carn, r.stereo_maxn,
    coalesce(r.measured, false) AS measured, r.number_length
  FROM (SELECT `count`, sc, carn, {key} AS k FROM {{ck}} WHERE sl) c LEFT JOIN rollup r ON c.k = r.k
  UNION ALL
  SELECT {_by(by)}campaignid, `count`, sl, sc, carn, CAST(NULL AS BIGINT) AS stereo_maxn,
    false AS measured, CAST(NULL AS BIGINT) AS number_length
  FROM {{ck}} WHERE NOT sl
),
j AS (
  SELECT {b}campaignid, `count`, sl, sc, carn, stereo_maxn, measured, number_length, count(1) AS n
  FROM beside GROUP BY {b}campaignid, `count`, sl, sc, carn, stereo_maxn, measured, number_length
),
totals AS (
  SELECT {b}campaignid,
    sum(n) AS n_rows,
    CASE WHEN count_if(`count` IS NULL) = 0 THEN sum(n * `count`) END AS total_count,
    sum(IF(carn, n, 0)) AS carn_rows,
    CASE WHEN count_if(carn AND `count` IS NULL) = 0 THEN sum(CASE WHEN carn THEN n * `count` END) END AS carn_total,
    sum(CASE WHEN sc AND sl AND measured AND number_length > `count` THEN n * (number_length - `count`) END)
      AS extra_lengths,
    sum(CASE WHEN sc AND sl AND measured AND number_length < `count` THEN n * (`count` - number_length) END)
      AS extra_count,
    sum(CASE WHEN carn AND sc AND sl AND measured AND number_length > `count` THEN n * (number_length - `count`) END)
      AS carn_extra_lengths,
    sum(CASE WHEN carn AND sc AND sl AND measured AND number_length < `count` THEN n * (`count` - number_length) END)
      AS carn_extra_count,
    sum(IF(sl AND NOT (`count` <=> stereo_maxn), n, 0)) AS rowwise_errors
  FROM j GROUP BY {b}campaignid
),
tallies AS (
  SELECT {b}campaignid, `count`, sum(IF(sl, n, 0)) AS n FROM j GROUP BY {b}campaignid, `count` HAVING sum(IF(sl, n, 0)) > 0
),
uncounted AS (
  SELECT {_by(by, 'm')}CAST(NULL AS BIGINT) AS v FROM {{meta}} m
  LEFT ANTI JOIN (SELECT DISTINCT {b}sample_url FROM {{ck}}) x ON {_by_eq(by, 'm', 'x')}m.sample_url = x.sample_url
  WHERE coalesce(m.successful_length = 'TRUE', false)
),
vset AS (
  SELECT {b}stereo_maxn AS v FROM j GROUP BY {b}stereo_maxn HAVING sum(IF(sl, n, 0)) > 0
  UNION
  SELECT {b}v FROM uncounted
),
errs AS (
  SELECT {_by(by, 't')}t.campaignid, sum(t.n) AS errors
  FROM tallies t LEFT ANTI JOIN vset v ON {_by_eq(by, 't', 'v')}t.`count` <=> v.v
  GROUP BY {_by(by, 't')}t.campaignid
),
recon AS (
  SELECT {_by(by, 't')}t.campaignid, t.carn_rows,
    CASE WHEN NOT coalesce(k.masked, false) THEN {pct(f't.n_rows - coalesce({errors}, 0)', 't.n_rows')} END
      AS count_vs_length,
    CASE WHEN NOT coalesce(k.masked, false) THEN {pct('coalesce(t.extra_lengths, 0)', 't.total_count')} END
      AS count_less_length,
    CASE WHEN NOT coalesce(k.masked, false) THEN {pct('coalesce(t.extra_count, 0)', 't.total_count')} END
      AS count_greater_length,
    CASE WHEN NOT coalesce(k.masked, false) AND {carn_rows}
      THEN {pct('coalesce(t.carn_extra_lengths, 0)', 't.carn_total')} END
      AS count_less_length_large_bodied_carnivores,
    CASE WHEN NOT coalesce(k.masked, false) AND {carn_rows}
      THEN {pct('coalesce(t.carn_extra_count, 0)', 't.carn_total')} END
      AS count_greater_length_large_bodied_carnivores
  FROM totals t
  LEFT JOIN errs e ON {_by_eq(by, 't', 'e')}t.campaignid <=> e.campaignid
  LEFT JOIN mask k ON {_by_eq(by, 't', 'k')}t.campaignid <=> k.campaignid
),
card AS (
  SELECT {_by(by, 'f')}f.campaignid, f.metadata_format, kc.metadata_matches_count, kl.metadata_matches_length,
    sc.count_matches_schema, r.count_vs_length, r.count_less_length, r.count_greater_length,
    r.count_less_length_large_bodied_carnivores, r.count_greater_length_large_bodied_carnivores,
    sz.length_greater_maximum_size
  FROM format_score f
  LEFT JOIN count_key_score kc ON {_by_eq(by, 'f', 'kc')}f.campaignid <=> kc.campaignid
  LEFT JOIN length_key_score kl ON {_by_eq(by, 'f', 'kl')}f.campaignid <=> kl.campaignid
  LEFT JOIN schema_score sc ON {_by_eq(by, 'f', 'sc')}f.campaignid <=> sc.campaignid
  LEFT JOIN recon r ON {_by_eq(by, 'f', 'r')}f.campaignid <=> r.campaignid
  LEFT JOIN size_score sz ON {_by_eq(by, 'f', 'sz')}f.campaignid <=> sz.campaignid
)
{final}
"""


# Where each score is computed, so one score can be asked for on its own.
SCORE_SOURCES = {
    "metadata_format": "format_score",
    "metadata_matches_count": "count_key_score",
    "metadata_matches_length": "length_key_score",
    "count_matches_schema": "schema_score",
    "count_vs_length": "recon",
    "count_less_length": "recon",
    "count_greater_length": "recon",
    "count_less_length_large_bodied_carnivores": "recon",
    "count_greater_length_large_bodied_carnivores": "recon",
    "length_greater_maximum_size": "size_score",
}


def campaign_scores(inputs: ScoreInputs, score: str | None = None, rowwise: bool = False) -> DataFrame:
    """The scorecard, or with ``score`` that one score for every campaign it covers.

    The scorecard has one row per campaign of the current metadata (null campaign included);
    a single score also covers campaigns seen only in the facts, such as the orphans' null
    campaign, and a carnivore score leaves out campaigns that counted no carnivore.
    """
    by = inputs.by
    if score is None:
        final = f"SELECT {_by(by)}campaignid, {', '.join(SCORE_COLUMNS)} FROM card"
    else:
        final = f"SELECT {_by(by)}campaignid, {score} FROM {SCORE_SOURCES[score]}"
        if score.endswith("_large_bodied_carnivores"):
            final += " WHERE carn_rows > 0"
    frames = {"meta": inputs.meta, "ck": inputs.ck, "lk": inputs.lk, "lh": inputs.life_history}
    return inputs.meta.sparkSession.sql(scores_sql(by, rowwise, final), **frames)


def scorecard(
    metadata: DataFrame,
    count: DataFrame,
    length: DataFrame,
    life_history: DataFrame,
    rowwise: bool = False,
    by: Sequence[str] = (),
    materialize: bool = False,
) -> DataFrame:
    """Scores 1 to 10 for every campaign of the current metadata (null campaign included).

    With ``rowwise`` score 5 tests each count against its own length total instead of the
    synthesis's value set.  With ``materialize`` the reduced inputs are stored first.
    """
    inputs = score_inputs(metadata, count, length, life_history, by, materialize)
    return campaign_scores(inputs, None, rowwise)
