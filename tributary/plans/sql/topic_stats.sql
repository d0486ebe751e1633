SELECT topic, count(*) AS messages, count(*) FILTER (WHERE msg_value IS NULL) AS tombstones,
       count(msg_key) AS keyed, count(DISTINCT msg_key) AS distinct_keys,
       timezone('UTC', min(arrived_at)) AS first_arrival, timezone('UTC', max(arrived_at)) AS last_arrival,
       avg(octet_length(msg_value)) AS avg_value_bytes
FROM raw_messages GROUP BY topic
