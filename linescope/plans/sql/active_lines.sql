-- Active main-company lines of the listed service types in the fixed id sample.
SELECT subscriber_id, customer_id, account_id, contract_id, phone FROM subscribers
WHERE status = 'AC' AND company_class IN ('T', 'A') AND service_type IN ('A', 'C', 'I', 'P')
  AND substr(CAST(subscriber_id AS VARCHAR), 10, 1) IN ('0', '1', '2', '3', '4')
