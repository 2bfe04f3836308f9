-- Lines joined by any chain of shared customers, accounts or billing addresses.
WITH RECURSIVE link AS (
  SELECT DISTINCT a.subscriber_id AS a, b.subscriber_id AS b FROM subscribers a JOIN subscribers b
  ON a.customer_id = b.customer_id OR a.account_id = b.account_id OR a.billing_address_id = b.billing_address_id
),
reach AS (SELECT subscriber_id AS a, subscriber_id AS b FROM subscribers
          UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a)
SELECT a AS subscriber_id, min(b) AS household_id, count(*) AS lines FROM reach GROUP BY a
