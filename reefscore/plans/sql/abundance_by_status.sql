-- Mean MaxN per successful sample for each taxon and protection status, synthesis '21'.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
ok AS (SELECT sample_url, status FROM meta WHERE successful_count = 'TRUE'),
sizes AS (SELECT status, count(*) AS samples FROM ok GROUP BY status),
maxn AS (
  SELECT o.status, c.sample_url, c.family, c.genus, c.species, coalesce(max(c."count"), 0) AS maxn
  FROM count_records c JOIN ok o ON c.sample_url = o.sample_url WHERE c.synthesis_id = '21'
  GROUP BY ALL
)
SELECT x.status, x.family, x.genus, x.species, s.samples, sum(x.maxn) / s.samples AS mean_maxn
FROM maxn x JOIN sizes s ON x.status IS NOT DISTINCT FROM s.status
GROUP BY x.status, x.family, x.genus, x.species, s.samples
