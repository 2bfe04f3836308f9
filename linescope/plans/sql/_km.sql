-- Great-circle km between (h_lat, h_lon) and (p_lat, p_lon) of a relation named pts, cosine clamped to [-1, 1].
SELECT *, 6371.0 * acos(CASE WHEN c > 1 THEN 1.0 WHEN c < -1 THEN -1.0 ELSE c END) AS km
FROM (SELECT *, sin(radians(h_lat)) * sin(radians(p_lat))
        + cos(radians(h_lat)) * cos(radians(p_lat)) * cos(radians(p_lon) - radians(h_lon)) AS c FROM pts)
