-- Visit flags per line, day, source and place, stacked from stays, Wi-Fi hits and arrivals.
WITH d AS @dwell_by_band@, w AS @wifi_hits@, n AS @navigation_arrivals@,
u AS (
  SELECT subscriber_id, dt, 'cell' AS source, site_id || ':' || sector_id AS place_id,
    CAST(s_10_16 > 1800 AS INTEGER) AS visit_10_16, CAST(s_16_17 + s_17_20 + s_20_22 > 1800 AS INTEGER) AS visit_16_22,
    CAST(total_seconds > 1800 AS INTEGER) AS visit_all
  FROM d
  UNION ALL
  SELECT subscriber_id, dt, 'wifi', mac, CAST(hits_10_16 >= 1 AS INTEGER), CAST(hits_16_22 >= 1 AS INTEGER),
    CAST(hits_all >= 1 AS INTEGER) FROM w
  UNION ALL
  SELECT subscriber_id, dt, 'nav', poi_id, CAST(arrivals_10_16 >= 1 AS INTEGER), CAST(arrivals_16_22 >= 1 AS INTEGER),
    CAST(arrivals_all >= 1 AS INTEGER) FROM n
)
SELECT *, CAST(isodow(dt) AS INTEGER) AS weekday FROM u
