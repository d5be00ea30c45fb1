-- Failing current metadata rows of synthesis '21' with one flag per broken rule.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
x AS (
  SELECT *, CASE WHEN regexp_full_match(trim(longitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(longitude_dd) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(latitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(latitude_dd) AS DOUBLE) END AS lat,
    nullif(CASE WHEN regexp_full_match(trim(depth_m), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(depth_m) AS DOUBLE) END, 0) AS depth, nullif(observer_count, 'Unknown') AS oc, nullif(observer_length, 'Unknown') AS ol
  FROM meta
),
r AS (
  SELECT sample_url, campaignid,
    (lon IS NULL OR lon > 180 OR lon < -180) AS bad_longitude,
    (lat IS NULL OR lat > 90 OR lat < -90) AS bad_latitude,
    (date_time IS NULL) AS no_date_time,
    (depth IS NULL) AS no_depth,
    NOT coalesce(status IN ('Fished', 'No-Take', 'I', 'II', 'III', 'IV', 'V', 'VI'), false) AS bad_status,
    (NOT coalesce(successful_count IN ('TRUE', 'FALSE'), false) OR NOT coalesce(successful_length IN ('TRUE', 'FALSE'), false)) AS bad_flags,
    (coalesce(successful_count = 'TRUE', false) AND oc IS NULL) AS no_observer_count,
    (coalesce(successful_length = 'TRUE', false) AND ol IS NULL) AS no_observer_length,
    (sample IS NULL) AS no_sample
  FROM x
)
SELECT * FROM r WHERE bad_longitude OR bad_latitude OR no_date_time OR no_depth OR bad_status OR bad_flags
  OR no_observer_count OR no_observer_length OR no_sample
