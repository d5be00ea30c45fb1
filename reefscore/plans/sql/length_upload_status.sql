-- Per campaign of synthesis '21': true when every sample says lengths were 'No'.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
)
SELECT campaignid, bool_and(coalesce(successful_length = 'No', false)) AS length_not_uploaded FROM meta GROUP BY campaignid
