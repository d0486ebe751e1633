SELECT msg_offset, v->>'id' AS id, v->>'first_name' AS first_name, v->>'last_name' AS last_name,
       v->>'email' AS email, v->>'gender' AS gender, v->>'ip_address' AS ip_address,
       '*************' || substr(v->>'cc', 13) AS cc
FROM (SELECT msg_offset, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'card_holders')
