-- After the whole table has streamed, the upserted ledger equals the batch ledger.
SELECT * FROM @payment_ledger@ l
