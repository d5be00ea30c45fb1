-- Per campaign of synthesis '21': fact rows uploaded over 180 days after their sample's first.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
facts AS (
  SELECT sample_url, uploaded_at, true AS is_count FROM count_records WHERE synthesis_id = '21'
  UNION ALL
  SELECT sample_url, uploaded_at, false AS is_count FROM length_records WHERE synthesis_id = '21'
),
firsts AS (SELECT sample_url, min(uploaded_at) AS first FROM facts GROUP BY sample_url),
late AS (
  SELECT f.*, m.campaignid FROM facts f JOIN firsts s ON f.sample_url = s.sample_url
  LEFT JOIN meta m ON f.sample_url = m.sample_url
  WHERE f.uploaded_at > s.first + INTERVAL 180 DAY
)
SELECT campaignid, count(*) FILTER (WHERE is_count) AS late_count_rows, count(*) FILTER (WHERE NOT is_count) AS late_length_rows,
  max(uploaded_at) AS latest_upload
FROM late GROUP BY campaignid
