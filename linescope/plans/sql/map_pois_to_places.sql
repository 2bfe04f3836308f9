-- POI primary paths matched to POI categories, with the minted 39-character place id.
SELECT DISTINCT p.poi_id, c.category_id,
  c.category_id || p.province_code || p.district_code || p.neighbourhood_code || p.village_code || 'TM'
    || CASE WHEN length(p.poi_id) >= 12 THEN p.poi_id ELSE lpad(p.poi_id, 12, '0') END AS place_id
FROM @primary_category@ p
JOIN categories c ON c.kind = 'POI'
  AND c.poi_path = p.level_1 || ':' || p.level_2 || ':' || p.level_3 || ':' || p.level_4
