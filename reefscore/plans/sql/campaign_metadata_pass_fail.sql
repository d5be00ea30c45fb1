-- Per campaign of synthesis '21': failing, passing and total metadata rows.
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
)
SELECT campaignid, count(*) FILTER (WHERE failed) AS failed, count(*) FILTER (WHERE NOT failed) AS passed,
  count(*) AS total
FROM checked GROUP BY campaignid
