-- Taxa listed more than once in life history, with distinct versions.
SELECT family, genus, species, count(*) AS rows, count(DISTINCT (caab_code, class, "order", fb_trophic_level, length_max_cm, fb_length_at_maturity_cm)) AS versions
FROM life_history GROUP BY family, genus, species HAVING count(*) >= 2
