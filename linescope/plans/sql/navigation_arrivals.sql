-- Route counts per line, day and known destination POI by estimated arrival hour.
WITH r AS (SELECT DISTINCT * FROM routes WHERE subscriber_id IS NOT NULL)
SELECT subscriber_id, dt, dest_poi_id AS poi_id,
  count(*) FILTER (WHERE hour(arrives_at) >= 10 AND hour(arrives_at) < 16) AS arrivals_10_16,
  count(*) FILTER (WHERE hour(arrives_at) >= 16 AND hour(arrives_at) < 22) AS arrivals_16_22,
  count(*) AS arrivals_all
FROM r WHERE dest_poi_id IN (SELECT poi_id FROM pois)
GROUP BY subscriber_id, dt, dest_poi_id
