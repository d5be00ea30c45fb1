-- Protection status values of the current metadata of synthesis '21', with row counts.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
)
SELECT status, count(*) AS rows FROM meta GROUP BY status
