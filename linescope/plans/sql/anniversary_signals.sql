-- Marriage and child signals per customer; each date with the calendar of its own row.
WITH a AS (
  SELECT customer_id, kind, calendar, CASE WHEN length(trim(anniversary_date)) = 8 THEN trim(anniversary_date) END AS d
  FROM anniversaries WHERE kind IN ('01', '02', '03', '08', '09', '10', '11', '12', '22')
), g AS (
  SELECT customer_id,
    max(d) FILTER (WHERE kind = '01') AS wd, max(d) FILTER (WHERE kind = '03') AS sd,
    max(d) FILTER (WHERE kind IN ('08', '09', '10', '11', '12')) AS cd
  FROM a GROUP BY customer_id
)
SELECT g.customer_id,
  CASE WHEN wd IS NOT NULL OR sd IS NOT NULL THEN 'Y' ELSE '#' END AS married,
  wd AS wedding_date,
  (SELECT max(calendar) FROM a WHERE a.customer_id = g.customer_id AND kind = '01' AND d = wd) AS wedding_calendar,
  sd AS spouse_birth_date,
  (SELECT max(calendar) FROM a WHERE a.customer_id = g.customer_id AND kind = '03' AND d = sd) AS spouse_birth_calendar,
  CASE WHEN cd IS NOT NULL THEN 'Y' ELSE '#' END AS has_child,
  cd AS child_birth_date,
  (SELECT max(calendar) FROM a WHERE a.customer_id = g.customer_id AND kind IN ('08', '09', '10', '11', '12') AND d = cd)
    AS child_birth_calendar
FROM g
