-- The row with the latest update of each address id (then the greatest detail, NULL lowest).
SELECT address_id, customer_id, base, detail, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY updated_at DESC, detail DESC NULLS LAST) AS r
  FROM addresses) WHERE r = 1
