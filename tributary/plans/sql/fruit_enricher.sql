SELECT msg_offset, v->>'name' AS name, CAST(v->>'count' AS INTEGER) AS count,
       calories, fat, sugar, carbohydrates, protein
FROM (SELECT msg_offset, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'fruit_intake') i
LEFT JOIN nutrient_facts n ON v->>'name' = n.fruit_name
