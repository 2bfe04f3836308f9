-- Billing e-mail or postal address id per class-T account, chosen by bill type.
SELECT account_id,
  max(email) FILTER (WHERE bill_type IN ('I', 'K', 'A', '0', 'G', '5', 'E')) AS billing_email,
  max(billing_address_id) FILTER (WHERE bill_type IN ('1', '4', 'C', '8')) AS billing_address_id
FROM subscribers WHERE company_class = 'T' GROUP BY account_id
