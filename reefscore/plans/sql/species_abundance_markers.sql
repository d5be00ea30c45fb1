-- Map points for the most frequent scientific name in synthesis '21'.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
topname AS (
  SELECT (coalesce(genus, 'NA') || ' ' || coalesce(species, 'NA')) AS scientific, count(*) AS n FROM count_records WHERE synthesis_id = '21'
  GROUP BY 1 ORDER BY n DESC, scientific ASC LIMIT 1
),
sel AS (
  SELECT c.sample_url, c."count", CASE WHEN regexp_full_match(trim(m.latitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(m.latitude_dd) AS DOUBLE) END AS latitude_dd, CASE WHEN regexp_full_match(trim(m.longitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(m.longitude_dd) AS DOUBLE) END AS longitude_dd, m.sample
  FROM count_records c LEFT JOIN meta m ON c.sample_url = m.sample_url
  WHERE c.synthesis_id = '21' AND (coalesce(c.genus, 'NA') || ' ' || coalesce(c.species, 'NA')) IN (SELECT scientific FROM topname)
)
SELECT sample_url, latitude_dd, longitude_dd, CAST("count" AS DOUBLE) / 10 AS radius, sample AS label, "count"
FROM sel WHERE latitude_dd IS NOT NULL AND longitude_dd IS NOT NULL
