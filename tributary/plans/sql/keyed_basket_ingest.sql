SELECT msg_offset, json_extract_string(decode(msg_key), '$.basketId') AS basketId,
       v->>'customerId' AS customerId, v->>'storeId' AS storeId,
       from_json(v->'products', '[{"productName":"VARCHAR","quantity":"INTEGER","unitPrice":"FLOAT","category":"VARCHAR"}]') AS products,
       timezone('UTC', TRY_CAST(v->>'timestamp' AS TIMESTAMPTZ)) AS timestamp
FROM (SELECT msg_offset, msg_key, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'baskets')
