WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
),
c AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.customers'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
),
o AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.orders'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)
SELECT o.id AS order_id, CAST(DATE '1970-01-01' + CAST(o.a->>'order_date' AS INTEGER) AS DATE) AS order_date,
       CAST(o.a->>'purchaser_id' AS BIGINT) AS purchaser_id,
       coalesce(c.a->>'fname', c.a->>'given_name') AS fname, c.a->>'lname' AS lname, c.a->>'email' AS email
FROM o JOIN c ON c.id = CAST(o.a->>'purchaser_id' AS BIGINT) AND c.op <> 'd'
WHERE o.op <> 'd'
