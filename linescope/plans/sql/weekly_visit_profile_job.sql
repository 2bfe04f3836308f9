-- The visit profile of the four weeks ending 2026-12-27, as the weekly job writes it.
SELECT * FROM @visit_profile@ v
