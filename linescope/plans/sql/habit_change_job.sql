-- Places visited in each of four weeks before or after 29 November 2026, but not in both windows.
WITH day AS (
  SELECT *, dt > '2026-11-29' AS later FROM @daily_place_visits@
  WHERE visit_all = 1 AND dt BETWEEN '2026-11-02' AND '2026-12-27'
),
place AS (
  SELECT subscriber_id, source, place_id, count(DISTINCT dt) FILTER (WHERE NOT later) AS days_before,
    count(DISTINCT dt) FILTER (WHERE later) AS days_after,
    count(DISTINCT date_trunc('week', dt)) FILTER (WHERE NOT later) = 4 AS regular_before,
    count(DISTINCT date_trunc('week', dt)) FILTER (WHERE later) = 4 AS regular_after
  FROM day GROUP BY ALL
)
SELECT subscriber_id, source, place_id, CASE WHEN regular_after THEN 'started' ELSE 'stopped' END AS change,
  days_before, days_after
FROM place WHERE regular_before <> regular_after
  AND subscriber_id IN (SELECT subscriber_id FROM day WHERE later)
  AND subscriber_id IN (SELECT subscriber_id FROM day WHERE NOT later)
