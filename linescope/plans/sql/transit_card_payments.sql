-- Normal card payments; brand = transport name, else the longest brand word the merchant starts with, else '#'.
WITH c AS (SELECT * FROM @_pay_base@ b WHERE feed = 'card' AND status = '정상' AND p_dt IS NOT NULL),
w AS (SELECT DISTINCT word FROM @_pay_words@ x),
hit AS (
  SELECT c.payment_id, arg_max(w.word, length(w.word)) AS bw
  FROM c JOIN w ON starts_with(c.merchant, w.word) GROUP BY c.payment_id
)
SELECT c.payment_id, p_dt AS dt, p_hour AS hour, subscriber_id, 'card' AS source,
  CASE WHEN merchant IN ('택시', '버스', '지하철') THEN merchant ELSE COALESCE(hit.bw, '#') END AS brand,
  CAST(NULL AS VARCHAR) AS shop_code, merchant AS shop_name, p_amount AS amount
FROM c LEFT JOIN hit USING (payment_id)
