-- Stays: each distinct ping lasts until the line's next ping of the day, or midnight; 4G rows kept afterwards.
WITH p AS (
  SELECT DISTINCT subscriber_id, dt, second, site_id, sector_id, radio FROM pings
), s AS (
  SELECT *, COALESCE(LEAD(second) OVER (
      PARTITION BY subscriber_id, dt
      ORDER BY second, site_id NULLS FIRST, sector_id NULLS FIRST, radio NULLS FIRST), 86400) AS end_second
  FROM p
)
SELECT subscriber_id, dt, second, CAST(end_second AS INTEGER) AS end_second, site_id, sector_id, radio,
       CAST(end_second - second AS INTEGER) AS seconds
FROM s
WHERE starts_with(radio, '4g')
