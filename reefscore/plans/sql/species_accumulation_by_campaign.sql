-- Taxa expected among any number of a campaign's samples, each taxon's chance to be missed as a product over draws.
WITH samples AS (
  SELECT synthesis_id, campaignid, sample_url FROM (
    SELECT * FROM sample_metadata QUALIFY row_number() OVER (PARTITION BY synthesis_id, sample_url ORDER BY uploaded_at DESC) = 1
  ) WHERE successful_count = 'TRUE'
),
sizes AS (SELECT synthesis_id, campaignid, count(*) AS size FROM samples GROUP BY ALL),
taxa AS (
  SELECT s.synthesis_id, s.campaignid, count(DISTINCT s.sample_url) AS found_in
  FROM samples s JOIN count_records c ON c.sample_url = s.sample_url AND c.synthesis_id = s.synthesis_id
  WHERE "count" > 0 GROUP BY s.synthesis_id, s.campaignid, family, genus, species
),
frequencies AS (SELECT synthesis_id, campaignid, found_in, count(*) AS taxa FROM taxa GROUP BY ALL),
drawn AS (SELECT *, unnest(range(1, size + 1)) AS samples FROM sizes)
SELECT d.synthesis_id, d.campaignid, d.samples, coalesce(sum(taxa * (1 - CASE WHEN d.samples > size - found_in THEN 0
  ELSE list_product([(size - found_in - i) / (size - i) FOR i IN range(0, d.samples)]) END)), 0) AS expected_taxa
FROM drawn d LEFT JOIN frequencies f ON f.synthesis_id = d.synthesis_id AND f.campaignid IS NOT DISTINCT FROM d.campaignid
GROUP BY d.synthesis_id, d.campaignid, d.samples
