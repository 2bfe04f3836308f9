-- Weekday and weekend homes of the 2026-12-27 snapshot, one row per line and day type with a known home.
SELECT subscriber_id, 'weekday' AS day_type, wd_home_code AS neighbourhood_code, wd_home_name AS neighbourhood,
  wd_home_lat AS lat, wd_home_lon AS lon
FROM home_profiles WHERE dt = DATE '2026-12-27' AND wd_home_code IS NOT NULL
UNION ALL
SELECT subscriber_id, 'weekend', we_home_code, we_home_name, we_home_lat, we_home_lon
FROM home_profiles WHERE dt = DATE '2026-12-27' AND we_home_code IS NOT NULL
