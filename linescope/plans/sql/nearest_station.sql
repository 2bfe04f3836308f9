-- The closest linked station of each cell, kept only if the cell is subway-tagged and the station is at street level.
WITH c AS @clean_cells@,
st AS (
  SELECT poi_id, avg(lat) AS s_lat, avg(lon) AS s_lon, max(station_line) AS station_line,
    max(basement_flag) AS basement_flag
  FROM @consolidate_pois@ p WHERE station_line IS NOT NULL GROUP BY poi_id
),
cand AS (
  SELECT c.site_id, c.sector_id, c.transit_tags, s.poi_id AS station_id, s.station_line, s.basement_flag,
    (c.lat - s.s_lat) ^ 2 + (c.lon - s.s_lon) ^ 2 AS d2
  FROM (SELECT *, unnest(station_ids) AS sid FROM c) c JOIN st s ON s.poi_id = c.sid
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, sector_id ORDER BY d2 ASC NULLS LAST, station_id) AS r FROM cand
)
SELECT site_id, sector_id, station_id, station_line, sqrt(d2) * 100000 AS dist
FROM best WHERE r = 1 AND contains(coalesce(transit_tags, ''), '(지)') AND basement_flag = 0
