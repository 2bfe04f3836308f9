-- Each payment once, with its parsed day, hour and amount (shared by the payment queries).
SELECT DISTINCT ON (payment_id) *,
  CASE WHEN feed IN ('wallet', 'card') AND regexp_full_match(pay_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(pay_date, '%Y-%m-%d') AS DATE)
       WHEN feed IN ('membership', 'carrier') AND regexp_full_match(pay_date, '[0-9]{8}')
         THEN CAST(try_strptime(pay_date, '%Y%m%d') AS DATE) END AS p_dt,
  TRY_CAST(substr(pay_time, 1, 2) AS INTEGER) AS p_hour,
  CASE WHEN regexp_full_match(replace(amount, ',', ''), '[0-9]+') THEN TRY_CAST(replace(amount, ',', '') AS BIGINT) END
    AS p_amount
FROM payments
