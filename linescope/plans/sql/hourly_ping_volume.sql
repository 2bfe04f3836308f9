-- Distinct pings and lines per day, hour and radio.
WITH p AS (SELECT DISTINCT subscriber_id, dt, second, site_id, sector_id, radio FROM pings)
SELECT dt, CAST(second // 3600 AS INTEGER) AS hour, radio, count(*) AS pings, count(DISTINCT subscriber_id) AS lines
FROM p GROUP BY ALL
