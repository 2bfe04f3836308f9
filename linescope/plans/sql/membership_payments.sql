-- Valid membership settlements with a non-zero amount.
SELECT payment_id, p_dt AS dt, p_hour AS hour, subscriber_id, 'membership' AS source, store_type AS brand,
  org_id AS shop_code, CAST(NULL AS VARCHAR) AS shop_name, p_amount AS amount
FROM @_pay_base@ b
WHERE feed = 'membership' AND cancel_code = '00' AND p_dt IS NOT NULL AND (p_amount IS NULL OR p_amount <> 0)
