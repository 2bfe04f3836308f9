-- Lines and mean weekday commute distance per (home, work) neighbourhood pair of the 2026-12-27 snapshot.
WITH pts AS (
  SELECT wd_home_code, wd_work_code, wd_home_lat AS h_lat, wd_home_lon AS h_lon, wd_work_lat AS p_lat,
    wd_work_lon AS p_lon
  FROM home_profiles
  WHERE dt = DATE '2026-12-27' AND wd_home_code IS NOT NULL AND wd_work_code IS NOT NULL
), d AS @_km@
SELECT wd_home_code AS home_code, wd_work_code AS work_code, count(*) AS lines, avg(km) AS mean_km
FROM d GROUP BY wd_home_code, wd_work_code
