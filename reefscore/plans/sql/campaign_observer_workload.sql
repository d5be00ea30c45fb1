-- Per campaign and annotator of synthesis '21': samples counted and measured, count rows and fish measured.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
c AS (SELECT sample_url, count(*) AS n FROM count_records WHERE synthesis_id = '21' GROUP BY sample_url),
f AS (
  SELECT sample_url, coalesce(sum(number), 0) AS fish FROM length_records
  WHERE synthesis_id = '21' AND length_mm IS NOT NULL GROUP BY sample_url
),
roles AS (
  SELECT m.campaignid, nullif(m.observer_count, 'Unknown') AS observer,
    CASE WHEN m.successful_count = 'TRUE' THEN 1 ELSE 0 END AS counted,
    CASE WHEN m.successful_count = 'TRUE' THEN coalesce(c.n, 0) ELSE 0 END AS count_rows,
    0 AS measured, 0 AS measured_fish
  FROM meta m LEFT JOIN c ON m.sample_url = c.sample_url
  UNION ALL
  SELECT m.campaignid, nullif(m.observer_length, 'Unknown'), 0, 0,
    CASE WHEN m.successful_length = 'TRUE' THEN 1 ELSE 0 END,
    CASE WHEN m.successful_length = 'TRUE' THEN coalesce(f.fish, 0) ELSE 0 END
  FROM meta m LEFT JOIN f ON m.sample_url = f.sample_url
)
SELECT campaignid, observer, CAST(sum(counted) AS BIGINT) AS samples_counted, CAST(sum(count_rows) AS BIGINT) AS count_rows,
  CAST(sum(measured) AS BIGINT) AS samples_measured, CAST(sum(measured_fish) AS BIGINT) AS measured_fish
FROM roles GROUP BY campaignid, observer
HAVING sum(counted) > 0 OR sum(measured) > 0
