-- Status, whole years of tenure at 2026-12-27 and bytes used per line and month.
SELECT subscriber_id, customer_id, usage_month, status,
  CAST(CASE WHEN length(start_date) = 8 AND regexp_full_match(start_date, '[0-9]{8}')
             AND try_strptime(start_date, '%Y%m%d') IS NOT NULL
       THEN floor(datediff('day', CAST(strptime(start_date, '%Y%m%d') AS DATE), DATE '2026-12-27') / 365) ELSE 0 END
    AS INTEGER) AS tenure_years,
  CAST((packets + lte_packets + web_packets) * 512 AS BIGINT) AS data_bytes, voice_seconds
FROM subscribers
