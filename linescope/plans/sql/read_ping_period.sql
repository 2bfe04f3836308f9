-- Every ping row of 2026-11-02 .. 2026-12-27, repeated rows included.
SELECT * FROM pings WHERE dt BETWEEN DATE '2026-11-02' AND DATE '2026-12-27'
