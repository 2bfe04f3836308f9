-- Presence at subway cells (seconds) stacked with hit counts at every Wi-Fi access point.
WITH d AS @dwell_by_band@, w AS @wifi_hits@
SELECT subscriber_id, dt, 'cell' AS source, site_id || ':' || sector_id AS place_id,
  s_06_09 AS morning, s_17_20 AS evening, total_seconds AS all_day
FROM d WHERE is_transit
UNION ALL
SELECT subscriber_id, dt, 'wifi', mac, hits_06_09, hits_17_20, hits_all FROM w
