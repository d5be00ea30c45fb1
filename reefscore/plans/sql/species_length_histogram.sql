-- 20-bin length histogram of the most frequent counted name in synthesis '21'.
WITH topname AS (
  SELECT (coalesce(genus, 'NA') || ' ' || coalesce(species, 'NA')) AS scientific, count(*) AS n FROM count_records WHERE synthesis_id = '21'
  GROUP BY 1 ORDER BY n DESC, scientific ASC LIMIT 1
),
vals AS (
  SELECT length_mm FROM length_records
  WHERE synthesis_id = '21' AND (coalesce(genus, 'NA') || ' ' || coalesce(species, 'NA')) IN (SELECT scientific FROM topname) AND length_mm IS NOT NULL AND NOT isnan(length_mm) AND NOT isinf(length_mm)
),
stats AS (
  SELECT min(length_mm) AS mn, max(length_mm) AS mx FROM vals 
),
st AS (
  SELECT *, (mn = mx OR 20 <= 1) AS single, (mx - mn) / 19.0 AS w,
    (mx - mn) / 19.0 / 2 + floor((mn - (mx - mn) / 19.0 / 2) / ((mx - mn) / 19.0)) * ((mx - mn) / 19.0) AS origin
  FROM stats
),
placed AS (
  SELECT 
    CASE WHEN s.single THEN 1 ELSE least(20, greatest(1, CAST(ceil((v.length_mm - s.origin) / s.w) AS BIGINT))) END AS bin
  FROM vals v JOIN st s ON TRUE
),
counts AS (SELECT bin, count(*) AS n FROM placed GROUP BY ALL),
grid AS (
  SELECT  s.mn, s.mx, s.single, s.w, s.origin, b.bin
  FROM st s, (SELECT range::INTEGER AS bin FROM range(1, 21)) b
  WHERE NOT s.single OR b.bin = 1
)
SELECT  g.bin,
  CASE WHEN g.single THEN g.mn ELSE g.origin + (g.bin - 1) * g.w END AS lower,
  CASE WHEN g.single THEN g.mx ELSE g.origin + g.bin * g.w END AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c ON TRUE AND g.bin = c.bin
