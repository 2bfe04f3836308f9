-- Weekday home-to-work distance of the 2026-12-27 snapshot, hours at 40 km/h and a long/short label.
WITH pts AS (
  SELECT subscriber_id, wd_home_lat AS h_lat, wd_home_lon AS h_lon, wd_work_lat AS p_lat, wd_work_lon AS p_lon
  FROM home_profiles WHERE dt = DATE '2026-12-27'
), d AS @_km@
SELECT subscriber_id, km AS commute_km, km / 40.0 AS commute_hours,
  CASE WHEN km > 30 THEN 'long' ELSE 'short' END AS commute_type
FROM d
