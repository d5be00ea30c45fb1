-- Life-history taxa counted as large-bodied carnivores.
SELECT family, genus, species, class, "order", fb_trophic_level, length_max_cm, fb_length_at_maturity_cm
FROM life_history
WHERE fb_trophic_level > 2.8 AND length_max_cm > 40 AND class = 'Actinopterygii'
  AND fb_length_at_maturity_cm IS NOT NULL AND NOT coalesce("order" IN ('Anguilliformes', 'Beloniformes', 'Lampriformes', 'Lophiiformes', 'Notacanthiformes', 'Ophidiiformes', 'Osmeriformes', 'Osteoglossiformes', 'Saccopharyngiformes', 'Siluriformes', 'Stomiiformes', 'Synbranchiformes', 'Syngnathiformes', 'Tetraodontiformes', 'Zeiformes'), false)
