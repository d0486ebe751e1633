SELECT msg_offset, v->>'orderId' AS orderId, v->>'customerId' AS customerId,
       CAST(v->>'orderNumber' AS INTEGER) AS orderNumber, v->>'product' AS product,
       CAST(v->>'backordered' AS BOOLEAN) AS backordered, CAST(v->>'cost' AS FLOAT) AS cost,
       v->>'description' AS description, make_timestamp(CAST(v->>'create_ts' AS BIGINT) * 1000) AS create_ts,
       v->>'creditCardNumber' AS creditCardNumber, CAST(v->>'discountPercent' AS INTEGER) AS discountPercent
FROM (SELECT msg_offset, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'retail_orders')
