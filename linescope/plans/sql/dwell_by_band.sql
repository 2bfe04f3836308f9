-- Seconds per line, day and known cell in eight day bands, as a range join of stays against the bands.
WITH stays AS @dwell_intervals@,
bands(name, lo, hi) AS (
  VALUES ('s_00_06', 0, 6), ('s_06_09', 6, 9), ('s_09_10', 9, 10), ('s_10_16', 10, 16),
         ('s_16_17', 16, 17), ('s_17_20', 17, 20), ('s_20_22', 20, 22), ('s_22_24', 22, 24)
),
cellk AS (
  SELECT site_id, sector_id, bool_or(contains(label, '(지)')) AS is_transit FROM cells GROUP BY site_id, sector_id
),
known AS (
  SELECT s.*, c.is_transit FROM stays s JOIN cellk c ON s.site_id = c.site_id AND s.sector_id = c.sector_id
),
piece AS (
  SELECT k.subscriber_id, k.dt, k.site_id, k.sector_id, b.name,
         LEAST(k.end_second, b.hi * 3600) - GREATEST(k.second, b.lo * 3600) AS overlap
  FROM known k JOIN bands b ON k.second < b.hi * 3600 AND k.end_second > b.lo * 3600
),
keys AS (SELECT DISTINCT subscriber_id, dt, site_id, sector_id, is_transit FROM known),
agg AS (
  SELECT subscriber_id, dt, site_id, sector_id,
    SUM(overlap) FILTER (WHERE name = 's_00_06') AS s_00_06, SUM(overlap) FILTER (WHERE name = 's_06_09') AS s_06_09,
    SUM(overlap) FILTER (WHERE name = 's_09_10') AS s_09_10, SUM(overlap) FILTER (WHERE name = 's_10_16') AS s_10_16,
    SUM(overlap) FILTER (WHERE name = 's_16_17') AS s_16_17, SUM(overlap) FILTER (WHERE name = 's_17_20') AS s_17_20,
    SUM(overlap) FILTER (WHERE name = 's_20_22') AS s_20_22, SUM(overlap) FILTER (WHERE name = 's_22_24') AS s_22_24
  FROM piece GROUP BY subscriber_id, dt, site_id, sector_id
)
SELECT k.subscriber_id, k.dt, k.site_id, k.sector_id,
  CAST(COALESCE(a.s_00_06, 0) AS BIGINT) AS s_00_06, CAST(COALESCE(a.s_06_09, 0) AS BIGINT) AS s_06_09,
  CAST(COALESCE(a.s_09_10, 0) AS BIGINT) AS s_09_10, CAST(COALESCE(a.s_10_16, 0) AS BIGINT) AS s_10_16,
  CAST(COALESCE(a.s_16_17, 0) AS BIGINT) AS s_16_17, CAST(COALESCE(a.s_17_20, 0) AS BIGINT) AS s_17_20,
  CAST(COALESCE(a.s_20_22, 0) AS BIGINT) AS s_20_22, CAST(COALESCE(a.s_22_24, 0) AS BIGINT) AS s_22_24,
  CAST(COALESCE(a.s_00_06, 0) + COALESCE(a.s_06_09, 0) + COALESCE(a.s_09_10, 0) + COALESCE(a.s_10_16, 0)
     + COALESCE(a.s_16_17, 0) + COALESCE(a.s_17_20, 0) + COALESCE(a.s_20_22, 0) + COALESCE(a.s_22_24, 0) AS BIGINT)
     AS total_seconds,
  k.is_transit
FROM keys k LEFT JOIN agg a USING (subscriber_id, dt, site_id, sector_id)
