-- Cell-name bigrams found inside any POI keyword, with their count, ratio and the number of keywords hit.
WITH i AS @_pair_inputs@,
h AS (
  SELECT site_id, sector_id, poi_id, category_id, bigrams,
    list_sort(list_distinct(list_filter(bigrams, lambda b: len(list_filter(keywords, lambda k: contains(k, b))) > 0)))
      AS hits,
    len(list_distinct(list_filter(keywords, lambda k: len(list_filter(bigrams, lambda b: contains(k, b))) > 0)))
      AS kw
  FROM i
)
SELECT site_id, sector_id, poi_id, category_id,
  CASE WHEN len(hits) > 0 THEN hits END AS partial_hits,
  CASE WHEN len(hits) > 0 THEN CAST(len(hits) AS INTEGER) END AS partial_num,
  CASE WHEN len(hits) > 0 THEN len(hits) / len(bigrams) END AS partial_ratio,
  CASE WHEN len(hits) > 0 THEN CAST(kw AS INTEGER) END AS keywords_hit
FROM h
