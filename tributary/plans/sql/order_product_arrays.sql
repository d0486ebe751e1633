WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
),
o AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.orders'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
),
l AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.order_lines'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
),
agg AS (
  SELECT CAST(a->>'order_id' AS BIGINT) AS order_id,
         coalesce(list_sort(list(CAST(a->>'product_id' AS BIGINT)) FILTER (WHERE a->>'product_id' IS NOT NULL)), []) AS ids
  FROM l WHERE op <> 'd' GROUP BY 1
)
SELECT o.id AS order_id, agg.ids AS product_ids FROM o LEFT JOIN agg ON agg.order_id = o.id WHERE o.op <> 'd'
