-- Trips between successive long visits, with visits found as islands of equal neighbourhoods.
WITH place AS (SELECT DISTINCT site_id, sector_id, neighbourhood_id AS area FROM cells),
stay AS (
  SELECT s.*, p.area, row_number() OVER (PARTITION BY subscriber_id, dt ORDER BY second)
       - row_number() OVER (PARTITION BY subscriber_id, dt, p.area ORDER BY second) AS island
  FROM @dwell_intervals@ s JOIN place p USING (site_id, sector_id) WHERE s.seconds > 0
),
visit AS (
  SELECT subscriber_id, dt, area, min(second) AS a, max(end_second) AS b FROM stay
  GROUP BY subscriber_id, dt, area, island HAVING max(end_second) - min(second) > 1800
),
trip AS (
  SELECT subscriber_id, dt, area AS from_id, b // 3600 AS departure_hour,
         lead(area) OVER (PARTITION BY subscriber_id, dt ORDER BY a) AS to_id FROM visit
)
SELECT dt, from_id, to_id, departure_hour, count(*) AS trips, count(DISTINCT subscriber_id) AS lines
FROM trip WHERE from_id <> to_id GROUP BY ALL
