-- Measured fish per sample and taxon of synthesis '21'.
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
SELECT campaignid, sample, family, genus, species, CASE WHEN count(number) = count(*) THEN sum(number) END AS number_length
FROM len WHERE length_mm IS NOT NULL GROUP BY ALL
