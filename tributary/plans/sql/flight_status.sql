WITH m AS (
  SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'flight_batches'
), f AS (
  SELECT json_extract(v, '$.flights[' || i || ']') AS f
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(v->'flights'), 0) AS BIGINT))) AS i FROM m)
)
SELECT timezone(f->'arrival'->>'timezone', timezone('UTC', strptime(substr(f->'live'->>'updated', 1, 19), '%Y-%m-%dT%H:%M:%S'))) AS update_timestamp,
       f->'airline'->>'name' AS airline_name, f->'airline'->>'iata' AS airline_iata,
       f->'flight'->>'number' AS flight_number, f->'departure'->>'airport' AS departuring_from,
       f->'departure'->>'iata' AS departuring_iata, f->'arrival'->>'airport' AS arriving_at,
       f->'arrival'->>'iata' AS arriving_iata, f->'arrival'->>'gate' AS arrival_gate,
       timezone(f->'arrival'->>'timezone', timezone('UTC', strptime(substr(f->'arrival'->>'estimated', 1, 19), '%Y-%m-%dT%H:%M:%S'))) AS arrival_time,
       CASE WHEN CAST(f->'departure'->>'delay' AS INTEGER) + CAST(f->'arrival'->>'delay' AS INTEGER) > 15
            THEN 'DELAYED' ELSE 'ON TIME' END AS flight_status,
       CASE WHEN CAST(f->'live'->>'is_ground' AS BOOLEAN) = false THEN 'IN FLIGHT'
            WHEN CAST(f->'live'->>'is_ground' AS BOOLEAN) = true
                 AND coalesce(f->'arrival'->>'actual', '') = '' THEN 'DEPARTING'
            ELSE 'ARRIVED' END AS flight_stage
FROM f
