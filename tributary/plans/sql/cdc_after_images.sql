WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
)
SELECT change_offset, CAST(p->'after'->>'id' AS BIGINT) AS id,
       coalesce(p->'after'->>'fname', p->'after'->>'given_name') AS fname, p->'after'->>'lname' AS lname,
       p->'after'->>'email' AS email, p->'after'->>'zip' AS zip, p->'after'->>'phone' AS phone,
       CAST(p->'after'->>'status' AS INTEGER) AS status, p->>'op' AS op,
       make_timestamp(CAST(p->>'ts_ms' AS BIGINT) * 1000) AS event_time
FROM e WHERE topic = 'shop.public.customers' AND (p->>'op') IN ('c', 'u', 'r')
