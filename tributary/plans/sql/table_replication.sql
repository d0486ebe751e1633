WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
), k AS (
  SELECT p->'source'->>'table' AS source_table,
         CAST((CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END)->>
              (CASE WHEN (p->'source'->>'table') = 'shipments' THEN 'shipment_id' ELSE 'id' END) AS BIGINT) AS row_key,
         CAST(p->'source'->>'lsn' AS BIGINT) AS last_seq, p->>'op' AS op, CAST(p->'after' AS VARCHAR) AS row_json
  FROM e WHERE starts_with(topic, 'shop.public.')
), cur AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY source_table, row_key ORDER BY last_seq DESC) = 1
)
SELECT source_table, row_key, last_seq, row_json FROM cur WHERE op <> 'd'
