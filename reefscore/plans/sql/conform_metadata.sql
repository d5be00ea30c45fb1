-- Every metadata upload of synthesis '21' in typed form.
SELECT sample_url, campaignid, sample, CASE WHEN regexp_full_match(trim(latitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(latitude_dd) AS DOUBLE) END AS latitude_dd, CASE WHEN regexp_full_match(trim(longitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(longitude_dd) AS DOUBLE) END AS longitude_dd,
  date_time, site, location, status, nullif(CASE WHEN regexp_full_match(trim(depth_m), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(depth_m) AS DOUBLE) END, 0) AS depth_m, successful_count, successful_length,
  nullif(observer_count, 'Unknown') AS observer_count, nullif(observer_length, 'Unknown') AS observer_length,
  synthesis_id, uploaded_at
FROM sample_metadata WHERE synthesis_id = '21'
