-- Wi-Fi ping counts per line, day and known access point, by hour range.
WITH p AS (
  SELECT DISTINCT subscriber_id, dt, second, site_id, sector_id, radio FROM pings WHERE radio = 'wifi'
)
SELECT p.subscriber_id, p.dt, p.site_id AS mac,
  count(*) FILTER (WHERE second // 3600 >= 10 AND second // 3600 < 16) AS hits_10_16,
  count(*) FILTER (WHERE second // 3600 >= 16 AND second // 3600 < 22) AS hits_16_22,
  count(*) FILTER (WHERE second // 3600 >= 6 AND second // 3600 < 9) AS hits_06_09,
  count(*) FILTER (WHERE second // 3600 >= 17 AND second // 3600 < 20) AS hits_17_20,
  count(*) AS hits_all
FROM p WHERE p.site_id IN (SELECT mac FROM access_points)
GROUP BY p.subscriber_id, p.dt, p.site_id
