-- The demographic profile of every usage month, as the monthly demographic job writes it.
SELECT * FROM @demographic_profile@ d
