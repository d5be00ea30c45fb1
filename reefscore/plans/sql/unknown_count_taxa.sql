-- Per campaign of synthesis '21': counted taxa missing from life history.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
cnt AS (
  SELECT c.sample_url, c.family, c.genus, c.species, c."count", m.sample, m.campaignid
  FROM count_records c LEFT JOIN meta m ON c.sample_url = m.sample_url
  WHERE c.synthesis_id = '21'
),
len AS (
  SELECT l.sample_url, l.family, l.genus, l.species, l.caab_code, l.length_mm, l.number, m.sample, m.campaignid
  FROM length_records l LEFT JOIN meta m ON l.sample_url = m.sample_url
  WHERE l.synthesis_id = '21'
)
SELECT campaignid, family, genus, species, count(*) AS rows FROM cnt c
WHERE NOT EXISTS (SELECT 1 FROM life_history h WHERE h.family IS NOT DISTINCT FROM c.family AND h.genus IS NOT DISTINCT FROM c.genus AND h.species IS NOT DISTINCT FROM c.species)
GROUP BY ALL
