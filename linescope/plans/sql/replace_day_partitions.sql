-- After writing 2026-11-02..2026-12-06 and then 2026-11-30..2026-12-27, the table holds the pings of both ranges once.
SELECT * FROM pings WHERE dt BETWEEN DATE '2026-11-02' AND DATE '2026-12-27'
