-- Length rows of synthesis '21' longer than their taxon's maximum size.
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
lhc AS (
  SELECT family, genus, species,
    CASE WHEN regexp_full_match(trim(caab_code), '[0-9]+') THEN TRY_CAST(trim(caab_code) AS INTEGER) END AS caab_code,
    length_max_cm
  FROM life_history
)
SELECT l.campaignid, l.sample, l.sample_url, l.family, l.genus, l.species, l.length_mm, l.number,
  h.length_max_cm * 10 AS length_max_mm
FROM len l JOIN lhc h ON l.family IS NOT DISTINCT FROM h.family AND l.genus IS NOT DISTINCT FROM h.genus AND l.species IS NOT DISTINCT FROM h.species AND l.caab_code IS NOT DISTINCT FROM h.caab_code
WHERE l.length_mm > h.length_max_cm * 10
