-- The 20 taxa with the most fish in the length data of synthesis '21'.
WITH f AS (
  SELECT family, genus, species, coalesce(sum(number), 0) AS fish FROM length_records WHERE synthesis_id = '21'
  GROUP BY family, genus, species
),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY fish DESC, family ASC NULLS FIRST, genus ASC NULLS FIRST, species ASC NULLS FIRST) AS INTEGER) AS rank,
    family, genus, species, fish
  FROM f
)
SELECT * FROM r WHERE rank <= 20
