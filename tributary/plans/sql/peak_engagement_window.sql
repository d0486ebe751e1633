WITH c AS (
  SELECT msg_offset, try_strptime(v->>'event_datetime', '%Y-%m-%d %H:%M:%S') AS ts,
         v->>'site_id' AS site_id, v->>'user_id' AS user_id,
         CAST(v->'engagement'->>'seconds_on_data' AS BIGINT) AS secs
  FROM (SELECT msg_offset, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages
        WHERE topic = 'clickstream')
),
w AS (
  SELECT site_id, user_id, timezone('UTC', to_timestamp(floor(epoch(ts) / 900) * 900 - k * 900)) AS ws, secs
  FROM c, range(4) r(k) WHERE ts IS NOT NULL
), g AS (
  SELECT site_id, user_id, ws, coalesce(sum(secs), 0) AS engagement, count(*) AS pages_visited
  FROM w GROUP BY ALL
)
SELECT site_id, user_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, engagement,
       pages_visited
FROM g QUALIFY row_number() OVER (PARTITION BY site_id, user_id ORDER BY engagement DESC, ws) = 1
