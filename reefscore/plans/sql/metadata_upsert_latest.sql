-- The current metadata: per sample, the latest upload.
SELECT * FROM sample_metadata QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
