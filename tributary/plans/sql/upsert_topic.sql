WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
)
SELECT DISTINCT CAST((CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END)->>'shipment_id' AS BIGINT) AS shipment_id,
       '{"shipment_id":' || ((CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END)->>'shipment_id') || '}' AS key,
       CASE WHEN (p->>'op') = 'd' THEN NULL ELSE CAST(p->'after' AS VARCHAR) END AS value,
       CAST(p->'source'->>'lsn' AS BIGINT) AS seq
FROM e WHERE topic = 'shop.public.shipments'
