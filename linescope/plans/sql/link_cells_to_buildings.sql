-- Cells with a building, carrying their cleaned name, transit and apartment tags and bigrams.
SELECT c.site_id, c.sector_id, c.building_id, c.name, c.transit_tags, c.apartment_tag, b.bigrams
FROM @clean_cells@ c LEFT JOIN @name_bigrams@ b USING (site_id, sector_id)
WHERE c.building_id IS NOT NULL
