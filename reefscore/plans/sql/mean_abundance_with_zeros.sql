-- Per campaign and taxon of synthesis '21': mean MaxN per sample with absences as zero.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
sizes AS (SELECT campaignid, count(*) AS samples FROM meta GROUP BY campaignid),
maxn AS (
  SELECT m.campaignid, c.sample_url, c.family, c.genus, c.species, coalesce(max(c."count"), 0) AS maxn
  FROM count_records c JOIN meta m ON c.sample_url = m.sample_url WHERE c.synthesis_id = '21'
  GROUP BY ALL
)
SELECT x.campaignid, x.family, x.genus, x.species, s.samples, count(*) FILTER (WHERE x.maxn > 0) AS present,
  sum(x.maxn) / s.samples AS mean_maxn
FROM maxn x JOIN sizes s ON x.campaignid IS NOT DISTINCT FROM s.campaignid
GROUP BY x.campaignid, x.family, x.genus, x.species, s.samples
