-- The daily visit table of every day in pings, as the daily visit job writes it.
SELECT * FROM @daily_place_visits@ v
