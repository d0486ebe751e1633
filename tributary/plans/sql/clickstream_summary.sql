WITH c AS (
  SELECT try_strptime(v->>'event_datetime', '%Y-%m-%d %H:%M:%S') AS ts, v->>'site_id' AS site_id,
         v->>'user_id' AS user_id, CAST(v->'engagement'->>'seconds_on_data' AS BIGINT) AS secs,
         CAST(v->'engagement'->>'percent_viewed' AS DOUBLE) AS pct
  FROM (SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'clickstream')
)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       site_id, user_id, count(*) AS pages_visited, sum(secs) AS total_seconds_on_site,
       avg(pct) AS avg_percent_viewed
FROM c WHERE ts IS NOT NULL
GROUP BY ALL
