-- Cells once each, the label cleaned into a name, and its bracket tags picked out by kind.
WITH d AS (SELECT DISTINCT * FROM cells),
t AS (
  SELECT *,
    replace(replace(replace(regexp_replace(label, '\([^)]*\)|\[[^\]]*\]', '', 'g'), 'BR_', ''), 'PR_', ''), ' ', '')
      AS name,
    list_sort(list_distinct(regexp_extract_all(label, '(\([^)]*\)|\[[^\]]*\])'))) AS tags
  FROM d
)
SELECT site_id, sector_id, name, tags,
  nullif(array_to_string(list_sort(list_filter(tags, lambda x: x IN ('(지)', '(철)', '(철2)', '(철K)', '(철K2)'))), ' '), '')
    AS transit_tags,
  nullif(array_to_string(list_filter(tags, lambda x: x = '(아)'), ' '), '') AS apartment_tag,
  nullif(array_to_string(list_filter(tags, lambda x: x = '(주)'), ' '), '') AS parking_tag,
  nullif(array_to_string(list_filter(tags, lambda x: x = '(인)'), ' '), '') AS building_tag,
  province, district, neighbourhood, building_id, station_ids, lat, lon
FROM t
