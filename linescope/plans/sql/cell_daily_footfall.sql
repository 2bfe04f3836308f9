-- Visitors, long-stay visitors and total dwell per cell and day.
SELECT site_id, sector_id, dt, count(DISTINCT subscriber_id) AS visitors,
  count(DISTINCT subscriber_id) FILTER (WHERE total_seconds > 1800) AS long_visitors,
  CAST(sum(total_seconds) AS BIGINT) AS dwell_seconds, bool_or(is_transit) AS is_transit
FROM @dwell_by_band@ d GROUP BY site_id, sector_id, dt
