-- The monthly spend of November 2026, as the monthly job run on 2026-11-30 writes it.
SELECT * FROM @monthly_spend@ m WHERE month = DATE '2026-11-01'
