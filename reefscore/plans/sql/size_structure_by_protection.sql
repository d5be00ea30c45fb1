-- One row per fish; every no-take length is compared with every fished one.
WITH places AS (
  SELECT sample_url, status
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) AS k FROM sample_metadata)
  WHERE k = 1 AND status IN ('No-Take', 'Fished')
),
rows AS (
  SELECT {'family': family, 'genus': genus, 'species': species} AS taxon, status = 'No-Take' AS no_take, length_mm AS mm, sum(number) AS fish
  FROM length_records JOIN places USING (sample_url) WHERE isfinite(length_mm) AND number >= 1 GROUP BY ALL
),
tallies AS (SELECT taxon, no_take, count(*) AS fish, quantile_disc(mm, 0.5) AS median FROM (SELECT *, unnest(range(CAST(fish AS BIGINT))) FROM rows) GROUP BY ALL),
pairs AS (
  SELECT a.taxon, sum(a.fish * b.fish * CASE WHEN a.mm > b.mm THEN 1 WHEN a.mm = b.mm THEN 0.5 ELSE 0 END) / sum(a.fish * b.fish) AS larger_share
  FROM rows a JOIN rows b ON a.taxon = b.taxon AND a.no_take AND NOT b.no_take GROUP BY a.taxon
),
gaps AS (
  SELECT here.taxon, here.mm,
    sum(r.fish) FILTER (r.no_take AND r.mm <= here.mm) AS n, sum(r.fish) FILTER (NOT r.no_take AND r.mm <= here.mm) AS f
  FROM (SELECT DISTINCT taxon, mm FROM rows) here JOIN rows r ON r.taxon = here.taxon GROUP BY ALL
)
SELECT n.taxon.family AS family, n.taxon.genus AS genus, n.taxon.species AS species, n.fish AS no_take_fish, f.fish AS fished_fish,
  n.median AS no_take_median_mm, f.median AS fished_median_mm, any_value(p.larger_share) AS larger_share,
  max(abs(coalesce(g.n, 0) / n.fish - coalesce(g.f, 0) / f.fish)) AS largest_gap
FROM tallies n JOIN tallies f ON n.taxon = f.taxon AND n.no_take AND NOT f.no_take
JOIN pairs p ON p.taxon = n.taxon JOIN gaps g ON g.taxon = n.taxon
GROUP BY n.taxon, n.fish, f.fish, n.median, f.median
