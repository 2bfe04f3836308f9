-- Four-week habits per line and place for the 28 days ending Sunday 2026-12-27.
WITH v AS @daily_place_visits@,
d AS (
  SELECT *, isodow(dt) AS wd FROM v
  WHERE dt BETWEEN DATE '2026-11-30' AND DATE '2026-12-27' AND visit_all = 1
)
SELECT subscriber_id, source, place_id, DATE '2026-11-30' AS window_start,
  count(DISTINCT dt) AS visit_days,
  count(*) FILTER (WHERE wd <= 5) AS weekday_days, count(*) FILTER (WHERE wd > 5) AS weekend_days,
  count(*) FILTER (WHERE wd <= 5 AND visit_10_16 = 1) AS weekday_10_16,
  count(*) FILTER (WHERE wd <= 5 AND visit_16_22 = 1) AS weekday_16_22,
  count(*) FILTER (WHERE wd > 5 AND visit_10_16 = 1) AS weekend_10_16,
  count(*) FILTER (WHERE wd > 5 AND visit_16_22 = 1) AS weekend_16_22,
  count(*) FILTER (WHERE wd = 1) AS days_mon, count(*) FILTER (WHERE wd = 2) AS days_tue,
  count(*) FILTER (WHERE wd = 3) AS days_wed, count(*) FILTER (WHERE wd = 4) AS days_thu,
  count(*) FILTER (WHERE wd = 5) AS days_fri, count(*) FILTER (WHERE wd = 6) AS days_sat,
  count(*) FILTER (WHERE wd = 7) AS days_sun,
  CAST(count(DISTINCT weekofyear(dt)) = 4 AS INTEGER) AS every_week,
  CAST(greatest(count(*) FILTER (WHERE wd = 1), count(*) FILTER (WHERE wd = 2), count(*) FILTER (WHERE wd = 3),
       count(*) FILTER (WHERE wd = 4), count(*) FILTER (WHERE wd = 5), count(*) FILTER (WHERE wd = 6),
       count(*) FILTER (WHERE wd = 7)) >= 4 AS INTEGER) AS same_day_every_week,
  CAST(weekofyear(min(dt)) AS INTEGER) AS first_week, CAST(weekofyear(max(dt)) AS INTEGER) AS last_week
FROM d GROUP BY subscriber_id, source, place_id
