-- Per successful sample of synthesis '21': carnivore taxa seen and their summed MaxN.
WITH meta AS (
  SELECT * FROM sample_metadata WHERE synthesis_id = '21'
  QUALIFY row_number() OVER (PARTITION BY sample_url ORDER BY uploaded_at DESC) = 1
),
carn AS (
  SELECT DISTINCT family, genus, species FROM life_history
  WHERE fb_trophic_level > 2.8 AND length_max_cm > 40 AND class = 'Actinopterygii'
    AND fb_length_at_maturity_cm IS NOT NULL AND NOT coalesce("order" IN ('Anguilliformes', 'Beloniformes', 'Lampriformes', 'Lophiiformes', 'Notacanthiformes', 'Ophidiiformes', 'Osmeriformes', 'Osteoglossiformes', 'Saccopharyngiformes', 'Siluriformes', 'Stomiiformes', 'Synbranchiformes', 'Syngnathiformes', 'Tetraodontiformes', 'Zeiformes'), false)
),
maxn AS (
  SELECT c.sample_url, c.family, c.genus, c.species, max(c."count") AS maxn
  FROM count_records c WHERE c.synthesis_id = '21' AND EXISTS (SELECT 1 FROM carn h WHERE h.family IS NOT DISTINCT FROM c.family AND h.genus IS NOT DISTINCT FROM c.genus AND h.species IS NOT DISTINCT FROM c.species)
  GROUP BY ALL
),
per AS (SELECT sample_url, count(*) FILTER (WHERE maxn > 0) AS t, sum(maxn) AS s FROM maxn GROUP BY sample_url)
SELECT m.sample_url, m.campaignid, CAST(coalesce(p.t, 0) AS BIGINT) AS carnivore_taxa, CAST(coalesce(p.s, 0) AS BIGINT) AS carnivore_maxn
FROM meta m LEFT JOIN per p ON m.sample_url = p.sample_url WHERE m.successful_count = 'TRUE'
