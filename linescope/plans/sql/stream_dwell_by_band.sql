-- After the whole table has streamed, dwell by band equals its batch form over all pings.
SELECT * FROM @dwell_by_band@ d
