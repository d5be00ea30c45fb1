-- Samples of synthesis '21' uploaded more than once.
SELECT sample_url, count(*) AS uploads, count(DISTINCT uploaded_at) AS versions, min(uploaded_at) AS first_upload,
  max(uploaded_at) AS last_upload
FROM sample_metadata WHERE synthesis_id = '21' GROUP BY sample_url HAVING count(*) >= 2
