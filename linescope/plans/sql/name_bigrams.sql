-- Letter-and-digit bigrams of each cell name that are not bigrams of its own region names.
WITH c AS @clean_cells@,
b AS (
  SELECT site_id, sector_id, name,
    CASE WHEN length(name) >= 2 THEN [substring(name, i, 2) FOR i IN range(1, length(name))] ELSE [] END AS nb,
    list_concat(
      CASE WHEN length(province) >= 2 THEN [substring(province, i, 2) FOR i IN range(1, length(province))] ELSE [] END,
      CASE WHEN length(district) >= 2 THEN [substring(district, i, 2) FOR i IN range(1, length(district))] ELSE [] END,
      CASE WHEN length(neighbourhood) >= 2
        THEN [substring(neighbourhood, i, 2) FOR i IN range(1, length(neighbourhood))] ELSE [] END) AS rb
  FROM c
),
k AS (
  SELECT site_id, sector_id,
    list_sort(list_distinct(list_filter(nb, lambda x: NOT list_contains(rb, x)
      AND regexp_full_match(x, '[\p{L}\p{Nd}]{2}')))) AS g
  FROM b
)
SELECT site_id, sector_id, CASE WHEN len(g) > 0 THEN g END AS bigrams FROM k
