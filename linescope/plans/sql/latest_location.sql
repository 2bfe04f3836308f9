-- Night-time area code from each line's newest snapshot.
SELECT DISTINCT h.subscriber_id, h.dt, h.wd_night_code AS night_area_code
FROM home_profiles h
WHERE h.dt = (SELECT max(dt) FROM home_profiles x WHERE x.subscriber_id = h.subscriber_id)
