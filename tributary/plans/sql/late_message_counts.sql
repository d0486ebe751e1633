WITH c AS (
  SELECT msg_offset, try_strptime(CAST(decode(msg_value) AS JSON)->>'event_datetime', '%Y-%m-%d %H:%M:%S') AS ts
  FROM raw_messages WHERE topic = 'clickstream'
), w AS (
  SELECT *, max(ts) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM c
)
SELECT date_trunc('hour', ts) AS hour,
       count(*) FILTER (WHERE NOT coalesce(ts < mb - INTERVAL 30 SECOND, false)) AS accepted,
       count(*) FILTER (WHERE coalesce(ts < mb - INTERVAL 30 SECOND, false)) AS dropped
FROM w WHERE ts IS NOT NULL GROUP BY 1
