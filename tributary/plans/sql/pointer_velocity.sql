WITH m AS (
  SELECT msg_offset, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'pointer_bundles'
), s AS (
  SELECT v->>'session_id' AS session_id, msg_offset, i,
         make_timestamp(TRY_CAST(left(v->>'server_time_millis', 13) AS BIGINT) * 1000) AS server_time,
         json_extract(v, '$.bundle.pointer_data[' || i || ']') AS d
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(v->'bundle'->'pointer_data'), 0) AS BIGINT))) AS i FROM m)
), p AS (
  SELECT session_id, server_time, TRY_CAST(d->>'determined_at' AS BIGINT) AS determined_at,
         CAST(d->'pos'->>'dx' AS DOUBLE) AS dx, CAST(d->'pos'->>'dy' AS DOUBLE) AS dy,
         CAST(d->>'size' AS DOUBLE) AS size, msg_offset, i
  FROM s
), l AS (
  SELECT *, lag(determined_at) OVER o AS pd, lag(dx) OVER o AS pdx, lag(dy) OVER o AS pdy
  FROM p WINDOW o AS (PARTITION BY session_id ORDER BY server_time, determined_at, msg_offset, i)
)
SELECT session_id, server_time, determined_at, dx, dy, size, abs(determined_at - pd) AS t_delta,
       sqrt(pow(dx - pdx, 2) + pow(dy - pdy, 2)) AS d_delta,
       CASE WHEN abs(determined_at - pd) IS NULL OR abs(determined_at - pd) = 0 THEN 0.0
            ELSE sqrt(pow(dx - pdx, 2) + pow(dy - pdy, 2)) / abs(determined_at - pd) END AS velocity
FROM l
