-- Apartment POI pairs with a keyword hit or two bigram hits, with the cell name and the category levels.
WITH k AS @score_keywords@, b AS @score_bigrams@, c AS @clean_cells@,
apt AS (SELECT DISTINCT poi_id, category_id FROM @enrich_building_pois@ e WHERE apartment_flag = 1)
SELECT DISTINCT k.site_id, k.sector_id, k.poi_id, k.category_id, c.name, g.level_1, g.level_2, g.level_3, g.level_4
FROM k JOIN b ON k.site_id = b.site_id AND k.sector_id = b.sector_id AND k.poi_id = b.poi_id
  AND k.category_id IS NOT DISTINCT FROM b.category_id
JOIN apt a ON a.poi_id = k.poi_id AND a.category_id = k.category_id
JOIN c ON c.site_id = k.site_id AND c.sector_id = k.sector_id
LEFT JOIN categories g ON g.category_id = k.category_id
WHERE coalesce(k.exact_num, 0) > 0 OR coalesce(b.partial_num, 0) > 1
