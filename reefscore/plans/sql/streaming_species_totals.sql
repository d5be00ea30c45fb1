-- Per synthesis and taxon of all count uploads: rows and summed MaxN.
SELECT synthesis_id, family, genus, species, count(*) AS count_rows, coalesce(sum("count"), 0) AS total_count
FROM count_records GROUP BY synthesis_id, family, genus, species
