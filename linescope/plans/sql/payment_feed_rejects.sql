-- Rows lost per feed and first failing rule; later copies of an identical row are 'repeated'.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id, feed, subscriber_id, phone, pay_date, pay_time, store_type,
      store_code, store_name, merchant, org_id, product_id, amount, status, cancel_code) AS copy_no
  FROM payments
), j AS (
  SELECT feed, CASE
    WHEN copy_no > 1 THEN 'repeated'
    WHEN NOT COALESCE(CASE WHEN feed IN ('wallet', 'card')
           THEN regexp_full_match(pay_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(pay_date, '%Y-%m-%d') IS NOT NULL
           ELSE regexp_full_match(pay_date, '[0-9]{8}') AND try_strptime(pay_date, '%Y%m%d') IS NOT NULL END, false)
      THEN 'bad_date'
    WHEN amount IS NULL OR NOT regexp_full_match(replace(amount, ',', ''), '[0-9]+') THEN 'bad_amount'
    WHEN feed IN ('wallet', 'card') AND status IS DISTINCT FROM '정상' THEN 'not_normal'
    WHEN feed = 'membership' AND cancel_code IS DISTINCT FROM '00' THEN 'not_normal'
    ELSE 'ok' END AS reason
  FROM r
)
SELECT feed, reason, count(*) AS rows FROM j GROUP BY feed, reason
