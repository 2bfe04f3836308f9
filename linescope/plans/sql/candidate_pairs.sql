-- Every in-building POI paired with every non-subway cell of the same building.
SELECT DISTINCT l.site_id, l.sector_id, e.poi_id, e.category_id, e.building_id
FROM @enrich_building_pois@ e JOIN @link_cells_to_buildings@ l USING (building_id)
WHERE NOT contains(coalesce(l.transit_tags, ''), '(지)')
