-- Count rows of synthesis '21' keyed with campaign and sample.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
)
SELECT c.*, m.sample, m.campaignid FROM count_records c LEFT JOIN meta m ON c.sample_url = m.sample_url
WHERE c.synthesis_id = '21'
