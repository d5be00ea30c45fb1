-- Yearly means over all samples of a location, then every pair of years.
WITH samples AS (
  SELECT sample_url, {'name': location} AS place, CAST(substr(date_time, 1, 4) AS INT) AS year
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) AS k FROM sample_metadata)
  WHERE k = 1 AND successful_count = 'TRUE' AND try_cast(substr(date_time, 1, 10) AS DATE) IS NOT NULL
    AND regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-](0[0-9]|1[0-4]):[0-5][0-9])')
),
seen AS (
  SELECT sample_url, {'family': family, 'genus': genus, 'species': species} AS taxon, max("count") AS maxn
  FROM count_records GROUP BY ALL HAVING max("count") > 0
),
found AS (SELECT DISTINCT place, taxon FROM seen JOIN samples USING (sample_url)),
yearly AS (
  SELECT f.place, f.taxon, s.year, avg(coalesce(c.maxn, 0)) AS mean
  FROM found f JOIN samples s ON s.place = f.place
  LEFT JOIN seen c ON c.sample_url = s.sample_url AND c.taxon = f.taxon
  GROUP BY ALL
),
pairs AS (
  SELECT a.place, a.taxon, (b.mean - a.mean) / (b.year - a.year) AS change
  FROM yearly a JOIN yearly b ON a.place = b.place AND a.taxon = b.taxon AND a.year < b.year
),
changes AS (
  SELECT place, taxon, median(change) AS slope, count(*) FILTER (change > 0) AS rises, count(*) FILTER (change < 0) AS falls
  FROM pairs GROUP BY ALL
)
SELECT y.place.name AS location, y.taxon.family AS family, y.taxon.genus AS genus, y.taxon.species AS species,
  count(*) AS years, any_value(c.slope) AS slope, coalesce(any_value(c.rises), 0) AS rises, coalesce(any_value(c.falls), 0) AS falls
FROM yearly y LEFT JOIN changes c ON c.place = y.place AND c.taxon = y.taxon
GROUP BY y.place, y.taxon
