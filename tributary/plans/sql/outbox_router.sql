WITH m AS (
  SELECT change_offset, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE topic = 'shop.message' AND change_value IS NOT NULL AND json_valid(decode(change_value))
), o AS (
  SELECT CAST(p->'source'->>'lsn' AS BIGINT) AS lsn,
         CAST(decode(from_base64(p->'message'->>'content')) AS JSON) AS c
  FROM m WHERE (p->>'op') = 'm' AND (p->'message'->>'prefix') = 'outbox'
)
SELECT DISTINCT c->>'id' AS message_id, c->>'aggregate_type' AS topic, c->>'aggregate_id' AS key,
       CAST(c->'payload' AS VARCHAR) AS value, lsn
FROM o
