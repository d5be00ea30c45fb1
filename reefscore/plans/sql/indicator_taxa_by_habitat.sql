-- Every habitat's samples are paired with every taxon, absences as zero rows.
WITH meta AS (
  SELECT sample_url FROM (SELECT *, row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) AS k FROM sample_metadata)
  WHERE k = 1 AND successful_count = 'TRUE'
),
described AS (
  SELECT sample_url, lower(trim(habitat)) AS habitat
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) AS k FROM sample_covariates)
  WHERE k = 1 AND trim(habitat) != ''
),
samples AS (SELECT * FROM meta JOIN described USING (sample_url)),
seen AS (
  SELECT sample_url, {'family': family, 'genus': genus, 'species': species} AS taxon, max("count") AS maxn
  FROM count_records GROUP BY ALL HAVING max("count") > 0
),
grid AS (
  SELECT s.habitat, t.taxon, count(*) AS samples, avg(coalesce(c.maxn, 0)) AS mean_maxn, avg(CASE WHEN c.maxn > 0 THEN 1 ELSE 0 END) AS fidelity
  FROM samples s CROSS JOIN (SELECT DISTINCT taxon FROM seen) t
  LEFT JOIN seen c ON c.sample_url = s.sample_url AND c.taxon IS NOT DISTINCT FROM t.taxon
  GROUP BY ALL
)
SELECT g.habitat, g.taxon.family AS family, g.taxon.genus AS genus, g.taxon.species AS species, g.samples, g.mean_maxn,
  g.mean_maxn / a.total AS specificity, g.fidelity, 100 * g.mean_maxn / a.total * g.fidelity AS indicator_value
FROM grid g JOIN (SELECT taxon, sum(mean_maxn) AS total FROM grid GROUP BY taxon) a ON a.taxon IS NOT DISTINCT FROM g.taxon
WHERE g.mean_maxn > 0
