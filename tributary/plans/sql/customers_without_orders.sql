WITH e AS (
  SELECT topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE topic IN ('shop.public.customers', 'shop.public.orders') AND change_value IS NOT NULL
    AND json_valid(decode(change_value))
), k AS (
  SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
         CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
  FROM e
), cur AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY lsn DESC) = 1
)
SELECT c.id, c.a->>'email' AS email
FROM cur c
WHERE c.topic = 'shop.public.customers' AND c.op <> 'd'
  AND NOT EXISTS (SELECT 1 FROM cur o WHERE o.topic = 'shop.public.orders' AND o.op <> 'd'
                  AND CAST(o.a->>'purchaser_id' AS BIGINT) = c.id)
