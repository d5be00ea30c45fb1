-- Per taxon of synthesis '21': measured fish, length range and weighted mean.
SELECT family, genus, species, sum(number) AS fish, min(length_mm) AS min_mm, max(length_mm) AS max_mm,
  sum(length_mm * number) / sum(number) AS mean_mm
FROM length_records WHERE synthesis_id = '21' AND length_mm IS NOT NULL AND number >= 1
GROUP BY family, genus, species
