-- Current metadata rows of synthesis '21' with a malformed deployment time.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
)
SELECT sample_url, campaignid, date_time FROM meta
WHERE date_time IS NOT NULL AND NOT coalesce(
  regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-](0[0-9]|1[0-4]):[0-5][0-9])')
  AND try_strptime(substr(date_time, 1, 10), '%Y-%m-%d') IS NOT NULL, false)
