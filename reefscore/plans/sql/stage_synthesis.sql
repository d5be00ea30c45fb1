-- Rows of each survey table of synthesis '21', as staged.
SELECT 'sample_metadata' AS table_name, '21' AS synthesis_id, count(*) AS rows FROM sample_metadata WHERE synthesis_id = '21'
UNION ALL SELECT 'count_records', '21', count(*) FROM count_records WHERE synthesis_id = '21'
UNION ALL SELECT 'length_records', '21', count(*) FROM length_records WHERE synthesis_id = '21'
