-- Rows and samples of synthesis '21' by table and verdict: the first rule that sets a row aside, or kept.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
checked AS (
  SELECT sample_url, campaignid,
    (lon IS NULL OR lon > 180 OR lon < -180 OR lat IS NULL OR lat > 90 OR lat < -90
     OR date_time IS NULL OR depth IS NULL OR sample IS NULL
     OR NOT coalesce(status IN ('Fished', 'No-Take', 'I', 'II', 'III', 'IV', 'V', 'VI'), false)
     OR NOT coalesce(successful_count IN ('TRUE', 'FALSE'), false)
     OR NOT coalesce(successful_length IN ('TRUE', 'FALSE'), false)
     OR (coalesce(successful_count = 'TRUE', false) AND oc IS NULL)
     OR (coalesce(successful_length = 'TRUE', false) AND ol IS NULL)) AS failed
  FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(longitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(longitude_dd) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(latitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(latitude_dd) AS DOUBLE) END AS lat,
      nullif(CASE WHEN regexp_full_match(trim(depth_m), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(depth_m) AS DOUBLE) END, 0) AS depth,
      nullif(observer_count, 'Unknown') AS oc, nullif(observer_length, 'Unknown') AS ol
    FROM meta
  ) x
),
uploads AS (
  SELECT u.sample_url, CASE
    WHEN row_number() OVER (PARTITION BY u.sample_url ORDER BY uploaded_at DESC) > 1 THEN 'superseded' WHEN failed THEN 'invalid' ELSE 'kept' END AS verdict
  FROM sample_metadata u JOIN checked c ON c.sample_url = u.sample_url WHERE synthesis_id = '21'
),
counts AS (
  SELECT c.sample_url, CASE WHEN k.sample_url IS NULL THEN 'orphan' WHEN k.failed THEN 'invalid_sample'
    WHEN NOT EXISTS (FROM life_history h WHERE h.family IS NOT DISTINCT FROM c.family AND h.genus IS NOT DISTINCT FROM c.genus AND h.species IS NOT DISTINCT FROM c.species)
      THEN 'unlisted_taxon'
    WHEN row_number() OVER (PARTITION BY c.sample_url, family, genus, species, "count", uploaded_at) > 1 THEN 'repeat' ELSE 'kept' END AS verdict
  FROM count_records c LEFT JOIN checked k ON k.sample_url = c.sample_url WHERE synthesis_id = '21'
),
lengths AS (
  SELECT l.sample_url, CASE WHEN k.sample_url IS NULL THEN 'orphan' WHEN k.failed THEN 'invalid_sample'
    WHEN NOT EXISTS (FROM life_history h WHERE h.family IS NOT DISTINCT FROM l.family AND h.genus IS NOT DISTINCT FROM l.genus AND h.species IS NOT DISTINCT FROM l.species)
      THEN 'unlisted_taxon'
    WHEN EXISTS (FROM life_history h WHERE h.family IS NOT DISTINCT FROM l.family AND h.genus IS NOT DISTINCT FROM l.genus AND h.species IS NOT DISTINCT FROM l.species
      AND l.caab_code IS NOT DISTINCT FROM CASE WHEN regexp_full_match(trim(h.caab_code), '[0-9]+') THEN TRY_CAST(trim(h.caab_code) AS INTEGER) END
      AND l.length_mm > h.length_max_cm * 10) THEN 'oversized' ELSE 'kept' END AS verdict
  FROM length_records l LEFT JOIN checked k ON k.sample_url = l.sample_url WHERE synthesis_id = '21'
)
SELECT table_name, verdict, count(*) AS rows, count(DISTINCT sample_url) AS samples
FROM (
  SELECT 'sample_metadata' AS table_name, * FROM uploads
  UNION ALL SELECT 'count_records', * FROM counts
  UNION ALL SELECT 'length_records', * FROM lengths
)
GROUP BY table_name, verdict
