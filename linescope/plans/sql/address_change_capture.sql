-- Address ids delivered more than once: versions, first and current detail and their times.
SELECT address_id, count(*) AS versions, arg_min(detail, updated_at) AS first_detail,
  arg_max(detail, updated_at) AS current_detail, min(updated_at) AS first_at, max(updated_at) AS current_at
FROM addresses GROUP BY address_id HAVING count(*) > 1
