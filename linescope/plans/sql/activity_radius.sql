-- Greatest distance in metres from the weekday home (2026-12-27 snapshot) to any cell stayed at on 2026-12-14..27.
WITH stays AS (
  SELECT DISTINCT subscriber_id, site_id, sector_id FROM @dwell_by_band@ b
  WHERE dt BETWEEN DATE '2026-12-14' AND DATE '2026-12-27'
),
loc AS (SELECT site_id, sector_id, any_value(lat) AS lat, any_value(lon) AS lon FROM cells GROUP BY site_id, sector_id),
home AS (
  SELECT subscriber_id, wd_home_lat AS h_lat, wd_home_lon AS h_lon FROM home_profiles
  WHERE dt = DATE '2026-12-27' AND wd_home_lat IS NOT NULL AND wd_home_lon IS NOT NULL
),
pts AS (
  SELECT s.subscriber_id, h.h_lat, h.h_lon, l.lat AS p_lat, l.lon AS p_lon
  FROM stays s JOIN loc l USING (site_id, sector_id) JOIN home h USING (subscriber_id)
), d AS @_km@
SELECT subscriber_id, CAST(trunc(max(km * 1000)) AS BIGINT) AS radius_m FROM d GROUP BY subscriber_id
