-- Home, work and night neighbourhoods of the week ending on 27 December 2026, by ranking.
WITH place AS (SELECT DISTINCT site_id, sector_id, neighbourhood_id, neighbourhood, lat, lon FROM cells),
week AS (SELECT *, isodow(dt) < 6 AS weekday FROM @dwell_by_band@ WHERE dt BETWEEN '2026-12-21' AND '2026-12-27'),
part AS (
  SELECT subscriber_id, site_id, sector_id, CASE WHEN weekday THEN 'wd_home' ELSE 'we_home' END AS part,
         s_00_06 + s_06_09 + s_17_20 + s_20_22 + s_22_24 AS s FROM week
  UNION ALL SELECT subscriber_id, site_id, sector_id, 'wd_work', s_09_10 + s_10_16 + s_16_17 FROM week WHERE weekday
  UNION ALL SELECT subscriber_id, site_id, sector_id, 'wd_night', s_00_06 + s_22_24 FROM week WHERE weekday
),
cell AS (SELECT subscriber_id, part, site_id, sector_id, sum(s) AS s FROM part GROUP BY ALL HAVING sum(s) > 0),
area AS (
  SELECT c.*, p.* EXCLUDE (site_id, sector_id), sum(s) OVER (PARTITION BY subscriber_id, part, neighbourhood_id) AS total
  FROM cell c JOIN place p USING (site_id, sector_id)
),
best AS (
  SELECT * FROM area QUALIFY row_number() OVER (
    PARTITION BY subscriber_id, part ORDER BY total DESC, neighbourhood_id, s DESC, site_id, sector_id) = 1
)
SELECT w.subscriber_id, DATE '2026-12-27' AS dt,
  h.lat AS wd_home_lat, h.lon AS wd_home_lon, h.neighbourhood_id AS wd_home_code, h.neighbourhood AS wd_home_name,
  h.total AS wd_home_seconds,
  e.lat AS we_home_lat, e.lon AS we_home_lon, e.neighbourhood_id AS we_home_code, e.neighbourhood AS we_home_name,
  e.total AS we_home_seconds,
  o.lat AS wd_work_lat, o.lon AS wd_work_lon, o.neighbourhood_id AS wd_work_code, o.neighbourhood AS wd_work_name,
  o.total AS wd_work_seconds,
  n.neighbourhood_id AS wd_night_code, n.neighbourhood AS wd_night_name, n.total AS wd_night_seconds
FROM (SELECT DISTINCT subscriber_id FROM week) w
LEFT JOIN best h ON h.subscriber_id = w.subscriber_id AND h.part = 'wd_home'
LEFT JOIN best e ON e.subscriber_id = w.subscriber_id AND e.part = 'we_home'
LEFT JOIN best o ON o.subscriber_id = w.subscriber_id AND o.part = 'wd_work'
LEFT JOIN best n ON n.subscriber_id = w.subscriber_id AND n.part = 'wd_night'
