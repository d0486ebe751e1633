SELECT v->>'advertising_id' AS user_id, timezone('UTC', TRY_CAST(v->>'timestamp' AS TIMESTAMPTZ)) AS engagement_datetime,
       'geolocation' AS engagement_type, v->>'device_id' AS engagement_source_id, v->>'location_guid' AS location_id
FROM (SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'geo_pings')
UNION ALL
SELECT v->>'payer_id', timezone('UTC', TRY_CAST(v->>'created_at' AS TIMESTAMPTZ)), 'pos-terminal',
       v->>'terminal_id', v->>'terminal_location'
FROM (SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'pos_sales')
