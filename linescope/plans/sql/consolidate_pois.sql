-- One row per POI group: plain average location, greatest region names, keyword set of all names and aliases.
WITH r AS (
  SELECT *, list_filter(list_concat([name, name_2, name_3, name_4], coalesce(aliases, [])), lambda x: x IS NOT NULL)
    AS parts FROM pois
),
g AS (
  SELECT poi_id, name, province_code, district_code, neighbourhood_code, village_code,
    class_1, class_2, class_3, class_4,
    max(province) AS province, max(district) AS district, max(neighbourhood) AS neighbourhood,
    avg(lat) AS lat, avg(lon) AS lon,
    list_sort(list_distinct(flatten(list(coalesce(category_entries, []))))) AS category_entries,
    max(building_id) AS building_id, max(station_line) AS station_line, max(basement_flag) AS basement_flag
  FROM r GROUP BY ALL
),
pieces AS (
  SELECT poi_id, name, province_code, district_code, neighbourhood_code, village_code,
    class_1, class_2, class_3, class_4,
    trim(unnest(string_split(regexp_replace(array_to_string(parts, '_'), '[()\[\]{},]', ' ', 'g'), '_'))) AS piece
  FROM r
),
k AS (
  SELECT poi_id, name, province_code, district_code, neighbourhood_code, village_code,
    class_1, class_2, class_3, class_4, list_sort(list_distinct(list(piece))) AS keywords
  FROM pieces WHERE piece <> '' GROUP BY ALL
)
SELECT g.poi_id, g.name, g.province_code, g.district_code, g.neighbourhood_code, g.village_code,
  g.province, g.district, g.neighbourhood, g.class_1, g.class_2, g.class_3, g.class_4, g.lat, g.lon,
  coalesce(k.keywords, []) AS keywords, g.category_entries, g.building_id, g.station_line, g.basement_flag
FROM g LEFT JOIN k USING (poi_id, name, province_code, district_code, neighbourhood_code, village_code,
  class_1, class_2, class_3, class_4)
