WITH o AS (
  SELECT v->>'orderId' AS orderId, v->>'customerId' AS customerId, v->>'product' AS product,
         CAST(v->>'cost' AS FLOAT) AS cost, make_timestamp(CAST(v->>'create_ts' AS BIGINT) * 1000) AS create_ts
  FROM (SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'retail_orders')
), c AS (
  SELECT decode(msg_key) AS k, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages
  WHERE topic = 'retail_customers'
  QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC) = 1
)
SELECT orderId, customerId, product, cost, create_ts, 'cost' AS branch FROM o WHERE cost > 100
UNION ALL
SELECT orderId, customerId, product, cost, create_ts, 'gold' FROM o
WHERE customerId IN (SELECT k FROM c WHERE v IS NOT NULL AND v->>'vip_status' = 'Gold')
