-- Pings per day, those first arriving two or more days after their day began, and the longest delay.
WITH p AS (
  SELECT subscriber_id, dt, second, site_id, sector_id, radio, min(received_at) AS arrival
  FROM pings GROUP BY ALL
)
SELECT dt, count(*) AS pings, count(*) FILTER (WHERE arrival >= CAST(dt + INTERVAL 2 DAY AS TIMESTAMP)) AS late_pings,
  CAST(max(date_diff('second', CAST(dt AS TIMESTAMP) + to_seconds(second), arrival)) AS BIGINT) AS max_delay_seconds
FROM p GROUP BY dt
