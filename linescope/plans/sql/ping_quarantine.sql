-- Rows per day and first failing rule; later copies of an identical row are 'repeated'.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id, dt, second, site_id, sector_id, radio, received_at) AS copy_no
  FROM pings
), j AS (
  SELECT dt, CASE
    WHEN copy_no > 1 THEN 'repeated'
    WHEN radio IS NULL THEN 'null_radio'
    WHEN radio <> 'wifi' AND sector_id IS NULL THEN 'null_sector'
    WHEN second < 0 OR second > 86399 THEN 'bad_second'
    WHEN radio = 'wifi' AND site_id NOT IN (SELECT mac FROM access_points WHERE mac IS NOT NULL) THEN 'unknown_site'
    WHEN radio <> 'wifi' AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.site_id = r.site_id AND c.sector_id = r.sector_id)
      THEN 'unknown_site'
    ELSE 'ok' END AS reason
  FROM r
)
SELECT dt, reason, count(*) AS rows FROM j GROUP BY dt, reason
