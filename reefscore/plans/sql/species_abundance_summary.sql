-- Per taxon of synthesis '21': presence, total and mean MaxN over successful samples.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
ok AS (SELECT sample_url FROM meta WHERE successful_count = 'TRUE'),
n AS (SELECT count(*) AS samples FROM ok),
maxn AS (
  SELECT c.sample_url, c.family, c.genus, c.species, coalesce(max(c."count"), 0) AS maxn
  FROM count_records c WHERE c.synthesis_id = '21' AND c.sample_url IN (SELECT sample_url FROM ok)
  GROUP BY ALL
)
SELECT family, genus, species, count(*) FILTER (WHERE maxn > 0) AS samples_present, CAST(sum(maxn) AS BIGINT) AS total_maxn,
  CASE WHEN ((SELECT samples FROM n)) IS NULL OR (count(*) FILTER (WHERE maxn > 0)) IS NULL THEN NULL WHEN ((SELECT samples FROM n)) = 0 THEN (CASE WHEN (count(*) FILTER (WHERE maxn > 0)) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((count(*) FILTER (WHERE maxn > 0)) AS DOUBLE) / CAST(((SELECT samples FROM n)) AS DOUBLE) * 100 END AS frequency,
  sum(maxn) / (SELECT samples FROM n) AS mean_maxn
FROM maxn GROUP BY family, genus, species
