-- Deployments of a campaign in synthesis '21' sharing exact coordinates.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
x AS (SELECT campaignid, sample_url, CASE WHEN regexp_full_match(trim(latitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(latitude_dd) AS DOUBLE) END AS latitude_dd, CASE WHEN regexp_full_match(trim(longitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(longitude_dd) AS DOUBLE) END AS longitude_dd FROM meta)
SELECT campaignid, latitude_dd, longitude_dd, count(*) AS samples, list_sort(list(sample_url)) AS sample_urls
FROM x WHERE latitude_dd IS NOT NULL AND longitude_dd IS NOT NULL
GROUP BY campaignid, latitude_dd, longitude_dd HAVING count(*) >= 2
