-- Each candidate pair with the cell's name and bigrams and the POI's distinctive keywords.
SELECT DISTINCT p.site_id, p.sector_id, p.poi_id, p.category_id, l.name, l.bigrams, e.keywords
FROM @candidate_pairs@ p
JOIN @link_cells_to_buildings@ l USING (site_id, sector_id, building_id)
JOIN (SELECT DISTINCT poi_id, building_id, category_id, keywords FROM @enrich_building_pois@ x) e
  ON e.poi_id = p.poi_id AND e.building_id = p.building_id AND e.category_id IS NOT DISTINCT FROM p.category_id
