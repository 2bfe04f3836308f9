-- POI keywords found literally in the cell name, with their count, ratio and the first one.
WITH i AS @_pair_inputs@,
h AS (
  SELECT site_id, sector_id, poi_id, category_id,
    list_sort(list_distinct(list_filter(keywords, lambda k: k <> '' AND contains(name, k)))) AS hits,
    len(list_distinct(list_filter(keywords, lambda k: k <> ''))) AS n
  FROM i
)
SELECT site_id, sector_id, poi_id, category_id,
  CASE WHEN len(hits) > 0 THEN hits END AS hits,
  CASE WHEN len(hits) > 0 THEN CAST(len(hits) AS INTEGER) END AS exact_num,
  CASE WHEN len(hits) > 0 THEN len(hits) / n END AS exact_ratio,
  CASE WHEN len(hits) > 0 THEN hits[1] END AS name_matched
FROM h
