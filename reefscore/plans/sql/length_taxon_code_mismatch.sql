-- Length rows of synthesis '21' of a listed taxon whose code matches none of its rows.
WITH lhc AS (
  SELECT family, genus, species,
    CASE WHEN regexp_full_match(trim(caab_code), '[0-9]+') THEN TRY_CAST(trim(caab_code) AS INTEGER) END AS caab_code
  FROM life_history
)
SELECT l.sample_url, l.family, l.genus, l.species, l.caab_code, l.length_mm, l.number
FROM length_records l
WHERE l.synthesis_id = '21'
  AND EXISTS (SELECT 1 FROM lhc h WHERE h.family IS NOT DISTINCT FROM l.family AND h.genus IS NOT DISTINCT FROM l.genus AND h.species IS NOT DISTINCT FROM l.species)
  AND NOT EXISTS (SELECT 1 FROM lhc h WHERE h.family IS NOT DISTINCT FROM l.family AND h.genus IS NOT DISTINCT FROM l.genus AND h.species IS NOT DISTINCT FROM l.species AND h.caab_code IS NOT DISTINCT FROM l.caab_code)
