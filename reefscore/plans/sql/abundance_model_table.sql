-- Counted samples of synthesis '21' with their covariates and responses.
WITH metadata AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
described AS (
  SELECT * FROM sample_covariates QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
carnivores AS (
  SELECT * FROM life_history
  WHERE fb_trophic_level > 2.8 AND length_max_cm > 40 AND class = 'Actinopterygii' AND fb_length_at_maturity_cm IS NOT NULL
    AND coalesce("order" NOT IN ('Anguilliformes', 'Beloniformes', 'Lampriformes', 'Lophiiformes', 'Notacanthiformes', 'Ophidiiformes',
      'Osmeriformes', 'Osteoglossiformes', 'Saccopharyngiformes', 'Siluriformes', 'Stomiiformes', 'Synbranchiformes', 'Syngnathiformes',
      'Tetraodontiformes', 'Zeiformes'), true)
),
maxn AS (
  SELECT sample_url, max("count") AS maxn, EXISTS (
    FROM carnivores k WHERE k.family IS NOT DISTINCT FROM c.family AND k.genus IS NOT DISTINCT FROM c.genus AND k.species IS NOT DISTINCT FROM c.species
  ) AS carnivore
  FROM count_records c WHERE synthesis_id = '21' GROUP BY sample_url, family, genus, species
),
abundance AS (
  SELECT sample_url, sum(maxn) AS total, count(*) FILTER (maxn > 0) AS richness, sum(maxn) FILTER (carnivore) AS carnivores FROM maxn GROUP BY sample_url
),
mature AS (
  SELECT sample_url, sum(number) AS fish FROM length_records l
  WHERE synthesis_id = '21' AND NOT isnan(length_mm) AND EXISTS (
    FROM carnivores k WHERE k.family IS NOT DISTINCT FROM l.family AND k.genus IS NOT DISTINCT FROM l.genus AND k.species IS NOT DISTINCT FROM l.species
      AND l.length_mm >= 10 * k.fb_length_at_maturity_cm
  ) GROUP BY sample_url
),
typed AS (
  SELECT *,
    regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-](0[0-9]|1[0-4]):[0-5][0-9])')
      AND try_cast(date_time[:10] AS DATE) IS NOT NULL AS dated
  FROM metadata
)
SELECT t.sample_url, campaignid, sample,
  CASE WHEN regexp_full_match(trim(latitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(latitude_dd) AS DOUBLE) END AS latitude_dd,
  CASE WHEN regexp_full_match(trim(longitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(longitude_dd) AS DOUBLE) END AS longitude_dd,
  nullif(CASE WHEN regexp_full_match(trim(depth_m), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(depth_m) AS DOUBLE) END, 0) AS depth_m,
  CASE WHEN dated THEN CAST(date_time[:10] AS DATE) END AS deployment_date,
  CASE WHEN dated THEN CAST(date_time[12:13] AS INT) END AS local_hour,
  site, location, status, habitat,
  CASE WHEN NOT isnan(relief) THEN relief END AS relief,
  CASE WHEN NOT isnan(visibility_m) THEN visibility_m END AS visibility_m,
  CASE WHEN NOT isnan(distance_to_coast_km) THEN distance_to_coast_km END AS distance_to_coast_km,
  CAST(coalesce(total, 0) AS BIGINT) AS total_abundance, coalesce(richness, 0) AS species_richness, CAST(coalesce(carnivores, 0) AS BIGINT) AS carnivore_maxn,
  CAST(CASE WHEN successful_length = 'TRUE' THEN coalesce(fish, 0) END AS BIGINT) AS mature_carnivores
FROM typed t
LEFT JOIN described d ON d.sample_url = t.sample_url
LEFT JOIN abundance a ON a.sample_url = t.sample_url
LEFT JOIN mature m ON m.sample_url = t.sample_url
WHERE successful_count = 'TRUE'
