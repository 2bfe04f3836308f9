-- Four lookup keys per building and province form (full, first two characters, none), with buildings per key.
WITH b AS (
  SELECT building_id, coalesce(province, '') AS prov, coalesce(city_district, '') AS cd, coalesce(road, '') AS road,
    coalesce(CAST(number AS VARCHAR), '') AS no, coalesce(CAST(sub_number AS VARCHAR), '') AS sub,
    coalesce(legal_neighbourhood, '') AS legal, coalesce(village, '') AS village,
    coalesce(CAST(lot AS VARCHAR), '') AS lot, coalesce(CAST(sub_lot AS VARCHAR), '') AS sublot,
    coalesce(admin_neighbourhood, '') AS admin, coalesce(block_name, '') AS block
  FROM buildings
),
p AS (
  SELECT *, prov AS pf FROM b UNION SELECT *, substr(prov, 1, 2) FROM b UNION SELECT *, '' FROM b
),
k AS (
  SELECT DISTINCT lookup_key, building_id, form FROM (
    SELECT pf || '|' || cd || '|' || road || '|' || no || '|' || sub || '|' || block AS lookup_key, building_id,
      'road' AS form FROM p
    UNION ALL SELECT pf || '|' || cd || '|' || legal || '|' || road || '|' || no || '|' || sub || '|' || block,
      building_id, 'legal_road' FROM p
    UNION ALL SELECT pf || '|' || cd || '|' || legal || '|' || village || '|' || lot || '|' || sublot || '|' || block,
      building_id, 'lot' FROM p
    UNION ALL SELECT pf || '|' || cd || '|' || admin || '|' || village || '|' || lot || '|' || sublot || '|' || block,
      building_id, 'admin_lot' FROM p)
)
SELECT k.lookup_key, k.building_id, k.form, c.n AS blocks_per_key
FROM k JOIN (SELECT lookup_key, count(DISTINCT building_id) AS n FROM k GROUP BY lookup_key) c USING (lookup_key)
