-- 20-bin length histograms of every taxon of synthesis '21'.
WITH vals AS (
  SELECT family, genus, species, length_mm FROM length_records
  WHERE synthesis_id = '21' AND TRUE AND length_mm IS NOT NULL AND NOT isnan(length_mm) AND NOT isinf(length_mm)
),
stats AS (
  SELECT family, genus, species, min(length_mm) AS mn, max(length_mm) AS mx FROM vals GROUP BY family, genus, species
),
st AS (
  SELECT *, (mn = mx OR 20 <= 1) AS single, (mx - mn) / 19.0 AS w,
    (mx - mn) / 19.0 / 2 + floor((mn - (mx - mn) / 19.0 / 2) / ((mx - mn) / 19.0)) * ((mx - mn) / 19.0) AS origin
  FROM stats
),
placed AS (
  SELECT v.family, v.genus, v.species, 
    CASE WHEN s.single THEN 1 ELSE least(20, greatest(1, CAST(ceil((v.length_mm - s.origin) / s.w) AS BIGINT))) END AS bin
  FROM vals v JOIN st s ON v.family IS NOT DISTINCT FROM s.family AND v.genus IS NOT DISTINCT FROM s.genus AND v.species IS NOT DISTINCT FROM s.species
),
counts AS (SELECT family, genus, species, bin, count(*) AS n FROM placed GROUP BY ALL),
grid AS (
  SELECT s.family, s.genus, s.species,  s.mn, s.mx, s.single, s.w, s.origin, b.bin
  FROM st s, (SELECT range::INTEGER AS bin FROM range(1, 21)) b
  WHERE NOT s.single OR b.bin = 1
)
SELECT g.family, g.genus, g.species,  g.bin,
  CASE WHEN g.single THEN g.mn ELSE g.origin + (g.bin - 1) * g.w END AS lower,
  CASE WHEN g.single THEN g.mx ELSE g.origin + g.bin * g.w END AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c ON g.family IS NOT DISTINCT FROM c.family AND g.genus IS NOT DISTINCT FROM c.genus AND g.species IS NOT DISTINCT FROM c.species AND g.bin = c.bin
