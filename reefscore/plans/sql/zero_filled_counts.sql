-- Count rows of synthesis '21' plus a zero row for every missing sample and taxon pair.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
c AS (SELECT sample_url, family, genus, species, "count" FROM count_records WHERE synthesis_id = '21'),
taxa AS (SELECT DISTINCT family, genus, species FROM c),
grid AS (SELECT m.sample_url, t.family, t.genus, t.species FROM meta m, taxa t)
SELECT * FROM c
UNION ALL
SELECT g.sample_url, g.family, g.genus, g.species, 0 AS "count" FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.sample_url = g.sample_url AND c.family IS NOT DISTINCT FROM g.family AND c.genus IS NOT DISTINCT FROM g.genus AND c.species IS NOT DISTINCT FROM g.species)
