-- After the whole table has streamed, each distinct ping once with its first arrival time.
SELECT * FROM @first_arrival_pings@ f
