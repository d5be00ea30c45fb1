-- Count rows of synthesis '21' whose sample has no metadata upload.
SELECT * FROM count_records c WHERE c.synthesis_id = '21'
  AND NOT EXISTS (SELECT 1 FROM sample_metadata m WHERE m.synthesis_id = '21' AND m.sample_url = c.sample_url)
