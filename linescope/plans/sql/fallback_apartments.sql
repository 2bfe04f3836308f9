-- Apartment-tagged cells that no apartment POI matched, with the fixed 'other apartment' category.
SELECT c.site_id, c.sector_id, 'N02040200010000' AS category_id
FROM @clean_cells@ c
WHERE c.apartment_tag IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM @match_apartments@ m WHERE m.site_id = c.site_id AND m.sector_id = c.sector_id)
