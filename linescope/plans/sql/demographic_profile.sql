-- Married and has-child per active or suspended line and month; a child implies marriage.
WITH u AS @service_usage@, s AS @anniversary_signals@
SELECT u.subscriber_id, u.usage_month,
  CASE WHEN s.married = 'Y' OR s.has_child = 'Y' THEN 'Y' ELSE '#' END AS married,
  CASE WHEN s.has_child = 'Y' THEN 'Y' ELSE '#' END AS has_child
FROM u LEFT JOIN s ON u.customer_id = s.customer_id
WHERE u.status IN ('AC', 'SP')
