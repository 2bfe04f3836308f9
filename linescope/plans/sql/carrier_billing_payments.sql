-- Carrier-billed purchases resolved from phone number to every line holding it.
SELECT b.payment_id, p_dt AS dt, p_hour AS hour, s.subscriber_id, 'carrier' AS source, '휴대폰결제' AS brand,
  product_id AS shop_code, store_name AS shop_name, p_amount AS amount
FROM @_pay_base@ b LEFT JOIN subscribers s ON b.phone = s.phone
WHERE feed = 'carrier' AND p_dt IS NOT NULL
