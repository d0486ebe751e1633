WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
), k AS (
  SELECT CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
         CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
  FROM e WHERE topic = 'shop.public.order_lines'
), cur AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)
SELECT CAST(a->>'order_id' AS BIGINT) AS order_id, count(*) AS line_count,
       sum(CAST(a->>'quantity' AS INTEGER)) AS total_quantity,
       sum(CAST(a->>'quantity' AS INTEGER) * CAST(a->>'price' AS DOUBLE)) AS amount,
       coalesce(list_sort(list(CAST(a->>'product_id' AS BIGINT)) FILTER (WHERE a->>'product_id' IS NOT NULL)), []) AS product_ids
FROM cur WHERE op <> 'd' GROUP BY 1
