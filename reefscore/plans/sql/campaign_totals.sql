-- Per campaign of synthesis '21': count rows, total MaxN and fish in length rows.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
cnt AS (
  SELECT c.sample_url, c.family, c.genus, c.species, c."count", m.sample, m.campaignid
  FROM count_records c LEFT JOIN meta m ON c.sample_url = m.sample_url
  WHERE c.synthesis_id = '21'
),
len AS (
  SELECT l.sample_url, l.family, l.genus, l.species, l.caab_code, l.length_mm, l.number, m.sample, m.campaignid
  FROM length_records l LEFT JOIN meta m ON l.sample_url = m.sample_url
  WHERE l.synthesis_id = '21'
),
c AS (SELECT campaignid, count(*) AS total_number_of_rows,
        CASE WHEN count("count") = count(*) THEN sum("count") END AS total_count FROM cnt GROUP BY campaignid),
l AS (SELECT campaignid, CASE WHEN count(number) = count(*) THEN sum(number) END AS number_of_lengths FROM len GROUP BY campaignid)
SELECT coalesce(c.campaignid, l.campaignid) AS campaignid, c.total_number_of_rows, c.total_count, l.number_of_lengths
FROM c FULL JOIN l ON c.campaignid IS NOT DISTINCT FROM l.campaignid
