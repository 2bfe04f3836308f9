-- Preferred address id and the rank of its source per sampled active line.
WITH l AS @active_lines@, b AS @billing_contacts@, c AS @customer_addresses@, n AS @latest_location@
SELECT l.subscriber_id, COALESCE(b.billing_address_id, c.signup_address_id, c.other_address_id) AS address_id,
  CAST(CASE WHEN b.billing_address_id IS NOT NULL THEN 1 WHEN c.signup_address_id IS NOT NULL THEN 2
       WHEN n.night_area_code IS NOT NULL THEN 3 WHEN c.other_address_id IS NOT NULL THEN 4 ELSE 5 END AS INTEGER)
    AS address_rank
FROM l LEFT JOIN b USING (account_id) LEFT JOIN c USING (customer_id) LEFT JOIN n USING (subscriber_id)
