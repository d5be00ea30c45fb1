-- Per synthesis of the landed length uploads: rows, distinct samples and fish.
SELECT synthesis_id, count(*) AS rows, count(DISTINCT sample_url) AS samples, coalesce(sum(number), 0) AS fish
FROM length_records GROUP BY synthesis_id
