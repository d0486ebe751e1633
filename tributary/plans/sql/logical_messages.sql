WITH m AS (
  SELECT change_offset, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE topic = 'shop.message' AND change_value IS NOT NULL AND json_valid(decode(change_value))
)
SELECT change_offset, CAST(p->'source'->>'txId' AS BIGINT) AS tx_id, CAST(p->'source'->>'lsn' AS BIGINT) AS lsn,
       CAST(decode(from_base64(p->'message'->>'content')) AS JSON)->>'user' AS "user",
       CAST(decode(from_base64(p->'message'->>'content')) AS JSON)->>'client_ip' AS client_ip,
       CAST(decode(from_base64(p->'message'->>'content')) AS JSON)->>'use_case' AS use_case,
       make_timestamp(CAST(p->>'ts_ms' AS BIGINT) * 1000) AS message_time
FROM m WHERE p->>'op' = 'm' AND (p->'message'->>'prefix') = 'audit'
