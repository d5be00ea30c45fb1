-- Rows, samples and campaigns of each survey table of synthesis '21'.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
)
SELECT 'sample_metadata' AS table_name, count(*) AS rows, count(DISTINCT sample_url) AS samples, count(DISTINCT campaignid) AS campaigns
FROM sample_metadata WHERE synthesis_id = '21'
UNION ALL
SELECT 'count_records', count(*), count(DISTINCT c.sample_url), count(DISTINCT m.campaignid)
FROM count_records c LEFT JOIN meta m ON c.sample_url = m.sample_url WHERE c.synthesis_id = '21'
UNION ALL
SELECT 'length_records', count(*), count(DISTINCT c.sample_url), count(DISTINCT m.campaignid)
FROM length_records c LEFT JOIN meta m ON c.sample_url = m.sample_url WHERE c.synthesis_id = '21'
