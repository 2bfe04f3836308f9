-- Days of use and of commuting per mode over 2026-12-14..27, stacked from car use, card fares and subway presence.
WITH car AS (SELECT * FROM @daily_car_use@ c WHERE dt BETWEEN DATE '2026-12-14' AND DATE '2026-12-27'),
fare AS (SELECT * FROM @daily_fare_use@ f WHERE dt BETWEEN DATE '2026-12-14' AND DATE '2026-12-27'),
pres AS (
  SELECT subscriber_id, dt, bool_or(all_day > 80) AS used,
    bool_or(isodow(dt) <= 5 AND (morning > 80 OR evening > 80)) AS commuted
  FROM @transit_presence@ p
  WHERE source = 'cell' AND dt BETWEEN DATE '2026-12-14' AND DATE '2026-12-27'
  GROUP BY subscriber_id, dt
),
stacked AS (
  SELECT subscriber_id, 'car' AS mode, CASE WHEN requests > 0 THEN 1 ELSE 0 END AS used,
    CASE WHEN requests > 0 AND commute = 1 THEN 1 ELSE 0 END AS commuted FROM car
  UNION ALL SELECT subscriber_id, 'bus', CASE WHEN bus_fares > 0 THEN 1 ELSE 0 END,
    CASE WHEN bus_fares > 0 AND bus_commute = 1 THEN 1 ELSE 0 END FROM fare
  UNION ALL SELECT subscriber_id, 'taxi', CASE WHEN taxi_fares > 0 THEN 1 ELSE 0 END,
    CASE WHEN taxi_fares > 0 AND taxi_commute = 1 THEN 1 ELSE 0 END FROM fare
  UNION ALL SELECT subscriber_id, 'metro', CASE WHEN metro_fares > 0 THEN 1 ELSE 0 END,
    CASE WHEN metro_fares > 0 AND metro_commute = 1 THEN 1 ELSE 0 END FROM fare
  UNION ALL SELECT subscriber_id, 'metro', CASE WHEN used THEN 1 ELSE 0 END,
    CASE WHEN used AND commuted THEN 1 ELSE 0 END FROM pres
)
SELECT subscriber_id,
  CAST(sum(used) FILTER (WHERE mode = 'metro') AS BIGINT) AS metro_days,
  CAST(sum(commuted) FILTER (WHERE mode = 'metro') AS BIGINT) AS metro_commute_days,
  CAST(sum(used) FILTER (WHERE mode = 'bus') AS BIGINT) AS bus_days,
  CAST(sum(commuted) FILTER (WHERE mode = 'bus') AS BIGINT) AS bus_commute_days,
  CAST(sum(used) FILTER (WHERE mode = 'taxi') AS BIGINT) AS taxi_days,
  CAST(sum(commuted) FILTER (WHERE mode = 'taxi') AS BIGINT) AS taxi_commute_days,
  CAST(sum(used) FILTER (WHERE mode = 'car') AS BIGINT) AS car_days,
  CAST(sum(commuted) FILTER (WHERE mode = 'car') AS BIGINT) AS car_commute_days,
  CAST(NULL AS BIGINT) AS train_days, CAST(NULL AS BIGINT) AS train_commute_days
FROM stacked GROUP BY subscriber_id
