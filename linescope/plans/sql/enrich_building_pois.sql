-- In-building POIs with their category flags and distinctive keywords (as an array and '_'-joined).
WITH p AS @primary_category@, c AS @consolidate_pois@, k AS @distinctive_keywords@,
pb AS (
  SELECT DISTINCT p.*, c.building_id FROM p JOIN c USING (poi_id, province_code, district_code, neighbourhood_code,
    village_code)
  WHERE c.building_id IS NOT NULL
)
SELECT DISTINCT pb.poi_id, pb.building_id, g.category_id, g.apartment_flag, g.building_flag, g.area_flag,
  k.keywords, array_to_string(k.keywords, '_') AS keyword_text
FROM pb
LEFT JOIN categories g ON g.kind = 'POI'
  AND g.poi_path = pb.level_1 || ':' || pb.level_2 || ':' || pb.level_3 || ':' || pb.level_4
LEFT JOIN k USING (poi_id, province_code, district_code, neighbourhood_code, village_code)
