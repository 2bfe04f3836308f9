-- Periods of equal weekday homes in successive weekly snapshots, by gaps and islands.
WITH seen AS (
  SELECT subscriber_id, dt, wd_home_code AS home_code,
    row_number() OVER (PARTITION BY subscriber_id ORDER BY dt)
      - row_number() OVER (PARTITION BY subscriber_id, wd_home_code ORDER BY dt) AS island
  FROM home_profiles WHERE wd_home_code IS NOT NULL
),
period AS (
  SELECT subscriber_id, home_code, min(dt) AS valid_from, count(*) AS snapshots
  FROM seen GROUP BY subscriber_id, home_code, island
)
SELECT subscriber_id, valid_from, home_code, lead(valid_from) OVER w AS valid_to, snapshots,
  lag(home_code) OVER w AS previous_code
FROM period WINDOW w AS (PARTITION BY subscriber_id ORDER BY valid_from)
