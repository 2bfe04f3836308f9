-- The four category levels of each primary (':1') entry of a consolidated POI; NULL levels if it has none.
WITH c AS @consolidate_pois@,
e AS (
  SELECT poi_id, province_code, district_code, neighbourhood_code, village_code,
    list_distinct(list_filter(category_entries, lambda x: suffix(x, ':1'))) AS prim FROM c
),
x AS (
  SELECT poi_id, province_code, district_code, neighbourhood_code, village_code,
    CASE WHEN len(prim) = 0 THEN [NULL] ELSE prim END AS entries FROM e
),
u AS (
  SELECT poi_id, province_code, district_code, neighbourhood_code, village_code, unnest(entries) AS entry FROM x
),
s AS (
  SELECT *, string_split(substring(entry, 5, greatest(length(entry) - 6, 0)), ':') AS p FROM u
)
SELECT DISTINCT poi_id, province_code, district_code, neighbourhood_code, village_code,
  CASE WHEN entry IS NOT NULL THEN p[1] END AS level_1, CASE WHEN entry IS NOT NULL THEN p[2] END AS level_2,
  CASE WHEN entry IS NOT NULL THEN p[3] END AS level_3, CASE WHEN entry IS NOT NULL THEN p[4] END AS level_4
FROM s
