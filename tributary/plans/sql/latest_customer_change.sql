WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
), k AS (
  SELECT change_offset,
         CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
         p->>'op' AS op, CAST(p->>'ts_ms' AS BIGINT) AS ts_ms
  FROM e WHERE topic = 'shop.public.customers'
)
SELECT change_offset, id, op, ts_ms FROM k
QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY id)
