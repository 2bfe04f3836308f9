-- Rows that each table loses when all cancelled lines are erased.
WITH gone AS (SELECT * FROM subscribers WHERE status = 'CN'),
stay AS (SELECT * FROM subscribers WHERE status IS DISTINCT FROM 'CN'),
g AS (SELECT subscriber_id FROM gone),
c AS (SELECT customer_id FROM gone WHERE customer_id NOT IN (SELECT customer_id FROM stay WHERE customer_id IS NOT NULL)),
a AS (SELECT account_id FROM gone WHERE account_id NOT IN (SELECT account_id FROM stay WHERE account_id IS NOT NULL)),
p AS (SELECT phone FROM gone WHERE phone NOT IN (SELECT phone FROM stay WHERE phone IS NOT NULL))
SELECT 'subscribers' AS table_name, count(*) AS rows_before, count_if(subscriber_id IN (FROM g)) AS rows_removed FROM subscribers
UNION ALL SELECT 'pings', count(*), count_if(subscriber_id IN (FROM g)) FROM pings
UNION ALL SELECT 'routes', count(*), count_if(subscriber_id IN (FROM g)) FROM routes
UNION ALL SELECT 'home_profiles', count(*), count_if(subscriber_id IN (FROM g)) FROM home_profiles
UNION ALL SELECT 'payments', count(*), count_if(coalesce(subscriber_id IN (FROM g), false)
                                                OR coalesce(feed = 'carrier' AND phone IN (FROM p), false)) FROM payments
UNION ALL SELECT 'accounts', count(*), count_if(coalesce(subscriber_id IN (FROM g), false)
                                                OR coalesce(account_id IN (FROM a), false)) FROM accounts
UNION ALL SELECT 'relations', count(*), count_if(coalesce(subscriber_id IN (FROM g), false)
                                                 OR coalesce(account_id IN (FROM a), false)) FROM relations
UNION ALL SELECT 'anniversaries', count(*), count_if(customer_id IN (FROM c)) FROM anniversaries
UNION ALL SELECT 'addresses', count(*), count_if(customer_id IN (FROM c)) FROM addresses
