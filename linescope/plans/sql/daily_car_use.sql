-- Route requests per line and day and a weekday commute-hours flag.
WITH r AS (SELECT DISTINCT * FROM routes WHERE subscriber_id IS NOT NULL)
SELECT subscriber_id, dt, count(*) AS requests,
  CAST(max(CASE WHEN isodow(requested_at) <= 5
    AND ((hour(requested_at) >= 6 AND hour(requested_at) < 9) OR (hour(requested_at) >= 17 AND hour(requested_at) < 20))
    THEN 1 ELSE 0 END) AS INTEGER) AS commute
FROM r GROUP BY subscriber_id, dt
