-- Records of each customer's lines, and carrier payments by phone numbers that only they have.
WITH line AS (SELECT DISTINCT customer_id, subscriber_id FROM subscribers),
number AS (
  SELECT phone, min(customer_id) AS customer_id FROM subscribers WHERE phone IS NOT NULL
  GROUP BY phone HAVING count(DISTINCT customer_id) = 1
)
SELECT customer_id, 'home_profiles' AS table_name, count(*) AS records
FROM (SELECT DISTINCT customer_id, t.* FROM home_profiles t JOIN line USING (subscriber_id)) GROUP BY ALL
UNION ALL SELECT customer_id, 'pings', count(*)
FROM (SELECT DISTINCT customer_id, t.* FROM pings t JOIN line USING (subscriber_id)) GROUP BY ALL
UNION ALL SELECT customer_id, 'routes', count(*)
FROM (SELECT DISTINCT customer_id, t.* FROM routes t JOIN line USING (subscriber_id)) GROUP BY ALL
UNION ALL SELECT customer_id, 'payments', count(*)
FROM (SELECT customer_id, t.* FROM payments t JOIN line USING (subscriber_id)
      UNION SELECT customer_id, t.* FROM payments t JOIN number n ON t.phone = n.phone AND t.feed = 'carrier') GROUP BY ALL
