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
c AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.customers'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
),
l AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.order_lines'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
),
p AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.phones'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
),
lines AS (
  SELECT CAST(a->>'order_id' AS BIGINT) AS order_id,
         list({'id': id, 'product_id': CAST(a->>'product_id' AS BIGINT), 'quantity': CAST(a->>'quantity' AS INTEGER),
                'price': CAST(a->>'price' AS DOUBLE)} ORDER BY id) AS lines
  FROM l WHERE op <> 'd' GROUP BY 1
), phones AS (
  SELECT CAST(a->>'customer_id' AS BIGINT) AS customer_id,
         list({'id': id, 'type': a->>'type', 'value': a->>'value'} ORDER BY id) AS phones
  FROM p WHERE op <> 'd' GROUP BY 1
)
SELECT o.id AS order_id, CAST(DATE '1970-01-01' + CAST(o.a->>'order_date' AS INTEGER) AS DATE) AS order_date,
       {'id': c.id, 'first_name': coalesce(c.a->>'fname', c.a->>'given_name'), 'last_name': c.a->>'lname',
         'email': c.a->>'email', 'phones': phones.phones} AS purchaser,
       lines.lines AS lines
FROM o JOIN c ON c.id = CAST(o.a->>'purchaser_id' AS BIGINT) AND c.op <> 'd'
LEFT JOIN phones ON phones.customer_id = c.id
LEFT JOIN lines ON lines.order_id = o.id
WHERE o.op <> 'd'
