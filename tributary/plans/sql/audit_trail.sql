WITH m AS (
  SELECT change_offset, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE topic = 'shop.message' AND change_value IS NOT NULL AND json_valid(decode(change_value))
),
msg AS (
  SELECT change_offset, CAST(p->'source'->>'txId' AS BIGINT) AS tx_id, CAST(p->'source'->>'lsn' AS BIGINT) AS lsn,
         p->>'op' AS op, p->'message'->>'prefix' AS prefix,
         CAST(decode(from_base64(p->'message'->>'content')) AS JSON) AS content
  FROM m WHERE p->>'op' = 'm'
), ch AS (
  SELECT change_offset, CAST(json_extract(decode(change_value), '$.payload.source.txId') AS BIGINT) AS tx_id,
         CAST(json_extract(decode(change_value), '$.payload.source.lsn') AS BIGINT) AS lsn,
         json_extract_string(decode(change_value), '$.payload.op') AS op,
         json_extract_string(decode(change_value), '$.payload.source.table') AS source_table
  FROM shop_changes
  WHERE starts_with(topic, 'shop.public.') AND change_value IS NOT NULL AND json_valid(decode(change_value))
), audit AS (SELECT DISTINCT tx_id, lsn, content FROM msg WHERE prefix = 'audit')
SELECT ch.change_offset, 'change' AS kind, ch.tx_id, ch.op, ch.source_table,
       a.content->>'user' AS audit_user, a.content->>'client_ip' AS audit_client_ip,
       a.content->>'use_case' AS audit_use_case
FROM ch LEFT JOIN LATERAL (
  SELECT content FROM audit WHERE audit.tx_id = ch.tx_id AND audit.lsn < ch.lsn ORDER BY audit.lsn DESC LIMIT 1
) a ON true
UNION ALL
SELECT change_offset, 'message', tx_id, op, NULL, NULL, NULL, NULL FROM msg WHERE prefix <> 'audit'
