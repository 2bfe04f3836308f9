-- Normal wallet payments in the common payment shape.
SELECT payment_id, p_dt AS dt, p_hour AS hour, subscriber_id, 'wallet' AS source, store_type AS brand,
  store_code AS shop_code, store_name AS shop_name, p_amount AS amount
FROM @_pay_base@ b WHERE feed = 'wallet' AND status = '정상' AND p_dt IS NOT NULL
