-- Distinct scientific names in the count data of synthesis '21' with their row counts.
SELECT (coalesce(genus, 'NA') || ' ' || coalesce(species, 'NA')) AS scientific, count(*) AS rows FROM count_records WHERE synthesis_id = '21' GROUP BY 1
