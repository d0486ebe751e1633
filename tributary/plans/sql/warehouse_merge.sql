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
)
SELECT id, CAST(DATE '1970-01-01' + CAST(a->>'order_date' AS INTEGER) AS DATE) AS order_date,
       CAST(a->>'purchaser_id' AS BIGINT) AS purchaser_id, lsn AS last_seq
FROM o WHERE op <> 'd'
