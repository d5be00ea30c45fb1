-- Count rows of the most frequent scientific name in synthesis '21', with their sample's metadata.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
topname AS (
  SELECT (coalesce(genus, 'NA') || ' ' || coalesce(species, 'NA')) AS scientific, count(*) AS n FROM count_records WHERE synthesis_id = '21'
  GROUP BY 1 ORDER BY n DESC, scientific ASC LIMIT 1
)
SELECT c.sample_url, c.family, c.genus, c.species, c."count", c.synthesis_id, c.uploaded_at, (coalesce(c.genus, 'NA') || ' ' || coalesce(c.species, 'NA')) AS scientific,
  m.campaignid, m.sample, m.latitude_dd, m.longitude_dd, m.date_time, m.site, m.location, m.status, m.depth_m, m.successful_count, m.successful_length, m.observer_count, m.observer_length
FROM count_records c LEFT JOIN meta m ON c.sample_url = m.sample_url
WHERE c.synthesis_id = '21' AND (coalesce(c.genus, 'NA') || ' ' || coalesce(c.species, 'NA')) IN (SELECT scientific FROM topname)
