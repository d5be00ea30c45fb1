-- Score 7 per campaign of synthesis '21': fish counted but not measured.
WITH
meta AS (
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
checked AS (
  SELECT sample_url, campaignid,
    (lon IS NULL OR lon > 180 OR lon < -180 OR lat IS NULL OR lat > 90 OR lat < -90
     OR date_time IS NULL OR depth IS NULL OR sample IS NULL
     OR NOT coalesce(status IN ('Fished', 'No-Take', 'I', 'II', 'III', 'IV', 'V', 'VI'), false)
     OR NOT coalesce(successful_count IN ('TRUE', 'FALSE'), false)
     OR NOT coalesce(successful_length IN ('TRUE', 'FALSE'), false)
     OR (coalesce(successful_count = 'TRUE', false) AND oc IS NULL)
     OR (coalesce(successful_length = 'TRUE', false) AND ol IS NULL)) AS failed
  FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(longitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(longitude_dd) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(latitude_dd), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(latitude_dd) AS DOUBLE) END AS lat,
      nullif(CASE WHEN regexp_full_match(trim(depth_m), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(depth_m) AS DOUBLE) END, 0) AS depth,
      nullif(observer_count, 'Unknown') AS oc, nullif(observer_length, 'Unknown') AS ol
    FROM meta
  ) x
),
format_score AS (
  SELECT campaignid, CASE WHEN (count(*)) IS NULL OR (count(*) FILTER (WHERE NOT failed)) IS NULL THEN NULL WHEN (count(*)) = 0 THEN (CASE WHEN (count(*) FILTER (WHERE NOT failed)) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((count(*) FILTER (WHERE NOT failed)) AS DOUBLE) / CAST((count(*)) AS DOUBLE) * 100 END AS metadata_format
  FROM checked GROUP BY campaignid
),
count_key_pairs AS (SELECT DISTINCT campaignid, sample FROM cnt),
count_key_score AS (
  SELECT p.campaignid,
    CASE WHEN (count(*)) IS NULL OR (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM meta m WHERE m.campaignid IS NOT DISTINCT FROM p.campaignid AND m.sample IS NOT DISTINCT FROM p.sample))) IS NULL THEN NULL WHEN (count(*)) = 0 THEN (CASE WHEN (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM meta m WHERE m.campaignid IS NOT DISTINCT FROM p.campaignid AND m.sample IS NOT DISTINCT FROM p.sample))) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((count(*) FILTER (WHERE EXISTS (SELECT 1 FROM meta m WHERE m.campaignid IS NOT DISTINCT FROM p.campaignid AND m.sample IS NOT DISTINCT FROM p.sample))) AS DOUBLE) / CAST((count(*)) AS DOUBLE) * 100 END AS metadata_matches_count
  FROM count_key_pairs p GROUP BY p.campaignid
),
length_key_pairs AS (SELECT DISTINCT campaignid, sample FROM len),
length_key_score AS (
  SELECT p.campaignid,
    CASE WHEN (count(*)) IS NULL OR (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM meta m WHERE m.campaignid IS NOT DISTINCT FROM p.campaignid AND m.sample IS NOT DISTINCT FROM p.sample))) IS NULL THEN NULL WHEN (count(*)) = 0 THEN (CASE WHEN (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM meta m WHERE m.campaignid IS NOT DISTINCT FROM p.campaignid AND m.sample IS NOT DISTINCT FROM p.sample))) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((count(*) FILTER (WHERE EXISTS (SELECT 1 FROM meta m WHERE m.campaignid IS NOT DISTINCT FROM p.campaignid AND m.sample IS NOT DISTINCT FROM p.sample))) AS DOUBLE) / CAST((count(*)) AS DOUBLE) * 100 END AS metadata_matches_length
  FROM length_key_pairs p GROUP BY p.campaignid
),
counted_taxa AS (SELECT DISTINCT campaignid, family, genus, species FROM cnt),
schema_score AS (
  SELECT t.campaignid,
    CASE WHEN (count(*)) IS NULL OR (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM life_history h WHERE h.family IS NOT DISTINCT FROM t.family AND h.genus IS NOT DISTINCT FROM t.genus AND h.species IS NOT DISTINCT FROM t.species))) IS NULL THEN NULL WHEN (count(*)) = 0 THEN (CASE WHEN (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM life_history h WHERE h.family IS NOT DISTINCT FROM t.family AND h.genus IS NOT DISTINCT FROM t.genus AND h.species IS NOT DISTINCT FROM t.species))) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((count(*) FILTER (WHERE EXISTS (SELECT 1 FROM life_history h WHERE h.family IS NOT DISTINCT FROM t.family AND h.genus IS NOT DISTINCT FROM t.genus AND h.species IS NOT DISTINCT FROM t.species))) AS DOUBLE) / CAST((count(*)) AS DOUBLE) * 100 END AS count_matches_schema
  FROM counted_taxa t GROUP BY t.campaignid
),
mask AS (
  SELECT campaignid, bool_and(coalesce(successful_length = 'No', false)) AS length_not_uploaded
  FROM meta GROUP BY campaignid
),
stereo AS (
  SELECT campaignid, sample, family, genus, species,
    CASE WHEN count(number) = count(*) THEN sum(number) END AS stereo_maxn
  FROM len GROUP BY ALL
),
counted_lengths AS (
  SELECT coalesce(st.campaignid, c.campaignid) AS campaignid, coalesce(st.sample, c.sample) AS sample, coalesce(st.family, c.family) AS family, coalesce(st.genus, c.genus) AS genus, coalesce(st.species, c.species) AS species, c.sample_url, c."count", st.stereo_maxn
  FROM stereo st FULL JOIN cnt c ON st.campaignid IS NOT DISTINCT FROM c.campaignid AND st.sample IS NOT DISTINCT FROM c.sample AND st.family IS NOT DISTINCT FROM c.family AND st.genus IS NOT DISTINCT FROM c.genus AND st.species IS NOT DISTINCT FROM c.species
),
with_metadata AS (
  SELECT coalesce(counted_lengths.sample_url, m.sample_url) AS sample_url, coalesce(counted_lengths.campaignid, m.campaignid) AS campaignid, coalesce(counted_lengths.sample, m.sample) AS sample, counted_lengths.family, counted_lengths.genus, counted_lengths.species, counted_lengths."count", counted_lengths.stereo_maxn, m.successful_length
  FROM counted_lengths FULL JOIN meta m ON counted_lengths.sample_url IS NOT DISTINCT FROM m.sample_url AND counted_lengths.campaignid IS NOT DISTINCT FROM m.campaignid AND counted_lengths.sample IS NOT DISTINCT FROM m.sample
),
kept_counts AS (SELECT * FROM with_metadata WHERE successful_length = 'TRUE'),
vset AS (SELECT DISTINCT stereo_maxn FROM kept_counts),
count_errors AS (SELECT campaignid, count(*) AS errors FROM kept_counts k WHERE NOT EXISTS (SELECT 1 FROM vset v WHERE v.stereo_maxn IS NOT DISTINCT FROM k."count") GROUP BY campaignid),
campaign_count_rows AS (SELECT campaignid, count(*) AS n FROM cnt GROUP BY campaignid),
count_length_score AS (
  SELECT r.campaignid,
    CASE WHEN coalesce(mk.length_not_uploaded, false) THEN NULL
         ELSE CASE WHEN (r.n) IS NULL OR (r.n - coalesce(e.errors, 0)) IS NULL THEN NULL WHEN (r.n) = 0 THEN (CASE WHEN (r.n - coalesce(e.errors, 0)) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((r.n - coalesce(e.errors, 0)) AS DOUBLE) / CAST((r.n) AS DOUBLE) * 100 END END AS count_vs_length
  FROM campaign_count_rows r
  LEFT JOIN count_errors e ON r.campaignid IS NOT DISTINCT FROM e.campaignid
  LEFT JOIN mask mk ON r.campaignid IS NOT DISTINCT FROM mk.campaignid
),
measured AS (
  SELECT campaignid, sample, family, genus, species,
    CASE WHEN count(number) = count(*) THEN sum(number) END AS number_length
  FROM len WHERE length_mm IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT ms.*, c.sample_url, c."count"
  FROM measured ms LEFT JOIN cnt c ON ms.campaignid IS NOT DISTINCT FROM c.campaignid AND ms.sample IS NOT DISTINCT FROM c.sample AND ms.family IS NOT DISTINCT FROM c.family AND ms.genus IS NOT DISTINCT FROM c.genus AND ms.species IS NOT DISTINCT FROM c.species
),
kept AS (
  SELECT r.* FROM r r LEFT JOIN meta m ON r.sample_url IS NOT DISTINCT FROM m.sample_url AND r.campaignid IS NOT DISTINCT FROM m.campaignid AND r.sample IS NOT DISTINCT FROM m.sample
  WHERE m.successful_count = 'TRUE' AND m.successful_length = 'TRUE'
),
tot AS (
  SELECT campaignid, CASE WHEN count("count") = count(*) THEN sum("count") END AS total
  FROM cnt GROUP BY campaignid
),
less AS (
  SELECT campaignid, sum(number_length - "count") AS extra FROM kept
  WHERE number_length > "count" GROUP BY campaignid
),
greater AS (
  SELECT campaignid, sum("count" - number_length) AS extra FROM kept
  WHERE number_length < "count" GROUP BY campaignid
),
carn AS (
  SELECT DISTINCT family, genus, species FROM life_history
  WHERE fb_trophic_level > 2.8 AND length_max_cm > 40 AND class = 'Actinopterygii'
    AND fb_length_at_maturity_cm IS NOT NULL AND NOT coalesce("order" IN ('Anguilliformes', 'Beloniformes', 'Lampriformes', 'Lophiiformes', 'Notacanthiformes', 'Ophidiiformes', 'Osmeriformes', 'Osteoglossiformes', 'Saccopharyngiformes', 'Siluriformes', 'Stomiiformes', 'Synbranchiformes', 'Syngnathiformes', 'Tetraodontiformes', 'Zeiformes'), false)
),
len_c AS (SELECT * FROM len l WHERE EXISTS (SELECT 1 FROM carn h WHERE h.family IS NOT DISTINCT FROM l.family AND h.genus IS NOT DISTINCT FROM l.genus AND h.species IS NOT DISTINCT FROM l.species)),
cnt_c AS (SELECT * FROM cnt c WHERE EXISTS (SELECT 1 FROM carn h WHERE h.family IS NOT DISTINCT FROM c.family AND h.genus IS NOT DISTINCT FROM c.genus AND h.species IS NOT DISTINCT FROM c.species)),
measured_c AS (
  SELECT campaignid, sample, family, genus, species,
    CASE WHEN count(number) = count(*) THEN sum(number) END AS number_length
  FROM len_c WHERE length_mm IS NOT NULL GROUP BY ALL
),
r_c AS (
  SELECT ms.*, c.sample_url, c."count"
  FROM measured_c ms LEFT JOIN cnt c ON ms.campaignid IS NOT DISTINCT FROM c.campaignid AND ms.sample IS NOT DISTINCT FROM c.sample AND ms.family IS NOT DISTINCT FROM c.family AND ms.genus IS NOT DISTINCT FROM c.genus AND ms.species IS NOT DISTINCT FROM c.species
),
kept_c AS (
  SELECT r.* FROM r_c r LEFT JOIN meta m ON r.sample_url IS NOT DISTINCT FROM m.sample_url AND r.campaignid IS NOT DISTINCT FROM m.campaignid AND r.sample IS NOT DISTINCT FROM m.sample
  WHERE m.successful_count = 'TRUE' AND m.successful_length = 'TRUE'
),
tot_c AS (
  SELECT campaignid, CASE WHEN count("count") = count(*) THEN sum("count") END AS total
  FROM cnt_c GROUP BY campaignid
),
less_c AS (
  SELECT campaignid, sum(number_length - "count") AS extra FROM kept_c
  WHERE number_length > "count" GROUP BY campaignid
),
greater_c AS (
  SELECT campaignid, sum("count" - number_length) AS extra FROM kept_c
  WHERE number_length < "count" GROUP BY campaignid
),
count_less_length AS (
  SELECT t.campaignid,
    CASE WHEN coalesce(mk.length_not_uploaded, false) THEN NULL
         ELSE CASE WHEN (t.total) IS NULL OR (coalesce(x.extra, 0)) IS NULL THEN NULL WHEN (t.total) = 0 THEN (CASE WHEN (coalesce(x.extra, 0)) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((coalesce(x.extra, 0)) AS DOUBLE) / CAST((t.total) AS DOUBLE) * 100 END END AS count_less_length
  FROM tot t
  LEFT JOIN less x ON t.campaignid IS NOT DISTINCT FROM x.campaignid
  LEFT JOIN mask mk ON t.campaignid IS NOT DISTINCT FROM mk.campaignid
),
count_greater_length AS (
  SELECT t.campaignid,
    CASE WHEN coalesce(mk.length_not_uploaded, false) THEN NULL
         ELSE CASE WHEN (t.total) IS NULL OR (coalesce(x.extra, 0)) IS NULL THEN NULL WHEN (t.total) = 0 THEN (CASE WHEN (coalesce(x.extra, 0)) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((coalesce(x.extra, 0)) AS DOUBLE) / CAST((t.total) AS DOUBLE) * 100 END END AS count_greater_length
  FROM tot t
  LEFT JOIN greater x ON t.campaignid IS NOT DISTINCT FROM x.campaignid
  LEFT JOIN mask mk ON t.campaignid IS NOT DISTINCT FROM mk.campaignid
),
count_less_length_large_bodied_carnivores AS (
  SELECT t.campaignid,
    CASE WHEN coalesce(mk.length_not_uploaded, false) THEN NULL
         ELSE CASE WHEN (t.total) IS NULL OR (coalesce(x.extra, 0)) IS NULL THEN NULL WHEN (t.total) = 0 THEN (CASE WHEN (coalesce(x.extra, 0)) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((coalesce(x.extra, 0)) AS DOUBLE) / CAST((t.total) AS DOUBLE) * 100 END END AS count_less_length_large_bodied_carnivores
  FROM tot_c t
  LEFT JOIN less_c x ON t.campaignid IS NOT DISTINCT FROM x.campaignid
  LEFT JOIN mask mk ON t.campaignid IS NOT DISTINCT FROM mk.campaignid
),
count_greater_length_large_bodied_carnivores AS (
  SELECT t.campaignid,
    CASE WHEN coalesce(mk.length_not_uploaded, false) THEN NULL
         ELSE CASE WHEN (t.total) IS NULL OR (coalesce(x.extra, 0)) IS NULL THEN NULL WHEN (t.total) = 0 THEN (CASE WHEN (coalesce(x.extra, 0)) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((coalesce(x.extra, 0)) AS DOUBLE) / CAST((t.total) AS DOUBLE) * 100 END END AS count_greater_length_large_bodied_carnivores
  FROM tot_c t
  LEFT JOIN greater_c x ON t.campaignid IS NOT DISTINCT FROM x.campaignid
  LEFT JOIN mask mk ON t.campaignid IS NOT DISTINCT FROM mk.campaignid
),
lhc AS (
  SELECT family, genus, species,
    CASE WHEN regexp_full_match(trim(caab_code), '[0-9]+') THEN TRY_CAST(trim(caab_code) AS INTEGER) END AS caab_code,
    length_max_cm
  FROM life_history
),
over10 AS (
  SELECT l.campaignid, l.number FROM len l JOIN lhc h ON l.family IS NOT DISTINCT FROM h.family AND l.genus IS NOT DISTINCT FROM h.genus AND l.species IS NOT DISTINCT FROM h.species AND l.caab_code IS NOT DISTINCT FROM h.caab_code
  WHERE l.length_mm > 10 * h.length_max_cm
),
overs AS (
  SELECT campaignid, CASE WHEN count(number) = count(*) THEN sum(number) END AS o FROM over10 GROUP BY campaignid
),
fish AS (
  SELECT campaignid, CASE WHEN count(number) = count(*) THEN sum(number) END AS f FROM len GROUP BY campaignid
),
length_greater_maximum_size AS (
  SELECT fi.campaignid,
    CASE WHEN (fi.f) IS NULL OR (CASE WHEN ov.campaignid IS NULL AND NOT EXISTS (SELECT 1 FROM over10 z WHERE z.campaignid IS NOT DISTINCT FROM fi.campaignid) THEN 0 ELSE ov.o END) IS NULL THEN NULL WHEN (fi.f) = 0 THEN (CASE WHEN (CASE WHEN ov.campaignid IS NULL AND NOT EXISTS (SELECT 1 FROM over10 z WHERE z.campaignid IS NOT DISTINCT FROM fi.campaignid) THEN 0 ELSE ov.o END) = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE CAST((CASE WHEN ov.campaignid IS NULL AND NOT EXISTS (SELECT 1 FROM over10 z WHERE z.campaignid IS NOT DISTINCT FROM fi.campaignid) THEN 0 ELSE ov.o END) AS DOUBLE) / CAST((fi.f) AS DOUBLE) * 100 END AS length_greater_maximum_size
  FROM fish fi LEFT JOIN overs ov ON fi.campaignid IS NOT DISTINCT FROM ov.campaignid
)
SELECT campaignid, count_greater_length FROM count_greater_length
