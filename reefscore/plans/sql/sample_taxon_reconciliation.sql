-- Measured fish against MaxN per sample and taxon of successful samples, synthesis '21'.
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
),
measured AS (
  SELECT campaignid, sample, family, genus, species,
    CASE WHEN count(number) = count(*) THEN sum(number) END AS number_length
  FROM len WHERE length_mm IS NOT NULL GROUP BY ALL
),
r AS (SELECT ms.*, c.sample_url, c."count" FROM measured ms LEFT JOIN cnt c ON ms.campaignid IS NOT DISTINCT FROM c.campaignid AND ms.sample IS NOT DISTINCT FROM c.sample AND ms.family IS NOT DISTINCT FROM c.family AND ms.genus IS NOT DISTINCT FROM c.genus AND ms.species IS NOT DISTINCT FROM c.species)
SELECT r.campaignid, r.sample, r.family, r.genus, r.species, r.number_length, r."count",
  r.number_length - r."count" AS difference
FROM r LEFT JOIN meta m ON r.sample_url IS NOT DISTINCT FROM m.sample_url AND r.campaignid IS NOT DISTINCT FROM m.campaignid AND r.sample IS NOT DISTINCT FROM m.sample
WHERE m.successful_count = 'TRUE' AND m.successful_length = 'TRUE'
