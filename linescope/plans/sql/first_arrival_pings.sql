-- Each distinct ping once, with its first arrival time.
SELECT subscriber_id, dt, second, site_id, sector_id, radio, min(received_at) AS first_received_at
FROM pings GROUP BY subscriber_id, dt, second, site_id, sector_id, radio
