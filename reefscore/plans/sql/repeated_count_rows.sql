-- Sample and taxon pairs of synthesis '21' with more than one count row.
SELECT sample_url, family, genus, species, count(*) AS rows, count(DISTINCT "count") AS distinct_counts
FROM count_records WHERE synthesis_id = '21' GROUP BY ALL HAVING count(*) >= 2
