-- Bus, taxi and metro card fares per line and day with commute flags.
WITH g AS (
  SELECT subscriber_id, p_dt AS dt, merchant,
    isodow(p_dt) <= 5 AND ((p_hour >= 6 AND p_hour < 9) OR (p_hour >= 17 AND p_hour < 20)) AS c
  FROM @_pay_base@ b
  WHERE feed = 'card' AND status = '정상' AND merchant IN ('버스', '택시', '지하철') AND p_dt IS NOT NULL
)
SELECT subscriber_id, dt,
  count(*) FILTER (WHERE merchant = '버스') AS bus_fares,
  count(*) FILTER (WHERE merchant = '택시') AS taxi_fares,
  count(*) FILTER (WHERE merchant = '지하철') AS metro_fares,
  CAST(max(CASE WHEN merchant = '버스' AND c THEN 1 ELSE 0 END) AS INTEGER) AS bus_commute,
  CAST(max(CASE WHEN merchant = '택시' AND c THEN 1 ELSE 0 END) AS INTEGER) AS taxi_commute,
  CAST(max(CASE WHEN merchant = '지하철' AND c THEN 1 ELSE 0 END) AS INTEGER) AS metro_commute
FROM g GROUP BY subscriber_id, dt
