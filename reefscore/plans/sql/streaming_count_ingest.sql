-- Per synthesis of the landed count uploads: rows, distinct samples and summed MaxN.
SELECT synthesis_id, count(*) AS rows, count(DISTINCT sample_url) AS samples, coalesce(sum("count"), 0) AS total_count
FROM count_records GROUP BY synthesis_id
