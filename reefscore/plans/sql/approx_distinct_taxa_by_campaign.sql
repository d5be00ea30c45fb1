-- Distinct counted taxa per campaign over all syntheses (exact count).
WITH meta AS (
  SELECT * FROM sample_metadata QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
pairs AS (
  SELECT DISTINCT m.campaignid, c.family, c.genus, c.species FROM count_records c LEFT JOIN meta m ON c.sample_url = m.sample_url
)
SELECT campaignid, count(*) AS taxa FROM pairs GROUP BY campaignid
