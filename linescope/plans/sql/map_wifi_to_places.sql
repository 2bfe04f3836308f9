-- Access points matched to Wi-Fi categories by their two-level path, with the minted place id.
SELECT a.mac, c.category_id,
  c.category_id || '0000000000' || 'TW' || CASE WHEN length(a.mac) >= 12 THEN a.mac ELSE lpad(a.mac, 12, '0') END
    AS place_id,
  a.name, a.lat, a.lon
FROM access_points a JOIN categories c ON c.kind = 'WIFI' AND c.wifi_path = a.category_1 || ':' || a.category_2
