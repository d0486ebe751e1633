WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
)
SELECT change_offset, p->'source'->>'db' AS source_db, p->'source'->>'table' AS source_table, p->>'op' AS op,
       CAST(CASE WHEN (p->'source'->>'table') = 'shipments'
                 THEN (CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END)->>'shipment_id'
                 ELSE (CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END)->>'id' END AS BIGINT) AS row_id,
       make_timestamp(CAST(p->'source'->>'ts_ms' AS BIGINT) * 1000) AS operation_time
FROM e WHERE starts_with(topic, 'shop.public.')
