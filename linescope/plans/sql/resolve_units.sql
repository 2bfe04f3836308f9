-- Floor and unit read from the tokens of each current address's detail, scanned from the right.
WITH a AS (
  SELECT address_id,
    list_reverse(list_filter(string_split_regex(coalesce(detail, ''), '[ ,\-]'), lambda t: t <> '')) AS rt
  FROM @latest_address_versions@ l
),
f AS (
  SELECT address_id,
    list_filter(rt, lambda t: regexp_full_match(t, '[0-9]+호|[0-9]+동[0-9]+호'))[1] AS unit_tok,
    list_filter(rt, lambda t: regexp_full_match(t, '[0-9]+층'))[1] AS floor_tok,
    list_filter(rt, lambda t: regexp_full_match(t, '[0-9]+'))[1] AS digit_tok,
    len(list_filter(rt, lambda t: regexp_full_match(t, '[0-9]+동'))) > 0 AS has_block
  FROM a
),
u AS (
  SELECT address_id,
    CASE WHEN unit_tok IS NOT NULL THEN regexp_extract(unit_tok, '([0-9]+)호$', 1)
         WHEN NOT has_block THEN digit_tok END AS unit_text,
    CASE WHEN unit_tok IS NULL THEN regexp_extract(floor_tok, '^([0-9]+)', 1) END AS floor_text
  FROM f
),
v AS (
  SELECT address_id,
    CASE WHEN unit_text IS NULL THEN NULL WHEN length(unit_text) >= 8 THEN 0 ELSE TRY_CAST(unit_text AS BIGINT) END
      AS unit_n,
    TRY_CAST(floor_text AS BIGINT) AS floor_n
  FROM u
)
SELECT address_id, CAST(coalesce(floor_n, unit_n // 100, 0) AS BIGINT) AS floor,
  CAST(coalesce(unit_n, 0) AS BIGINT) AS unit
FROM v
