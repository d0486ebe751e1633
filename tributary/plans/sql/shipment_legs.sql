WITH m AS (
  SELECT msg_offset, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'parcel_tracking'
), e AS (
  SELECT msg_offset, v->>'tracking_number' AS tracking_number, v->>'carrier_code' AS carrier_code, i,
         json_extract(v, '$.events[' || i || ']') AS ev
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(v->'events'), 0) AS BIGINT))) AS i FROM m)
), s AS (
  SELECT tracking_number, carrier_code, msg_offset, i, timezone('UTC', TRY_CAST(ev->>'occurred_at' AS TIMESTAMPTZ)) AS occurred_at,
         ev->>'description' AS description, CAST(ev->>'latitude' AS DOUBLE) AS latitude,
         CAST(ev->>'longitude' AS DOUBLE) AS longitude
  FROM e
), l AS (
  SELECT *, lag(occurred_at) OVER o AS p_at, lag(latitude) OVER o AS p_lat, lag(longitude) OVER o AS p_lon
  FROM s WINDOW o AS (PARTITION BY tracking_number ORDER BY occurred_at, msg_offset, i)
)
SELECT tracking_number, carrier_code, occurred_at, description, latitude, longitude,
       p_at AS occurred_at_prev,
       CAST(trunc((epoch(occurred_at) - epoch(p_at)) / 60) AS BIGINT) AS elapsed_minutes,
       12742 * asin(sqrt(pow(sin((p_lat - latitude) * 0.008725), 2)
         + cos(latitude * 0.01745) * cos(p_lat * 0.01745) * pow(sin((p_lon - longitude) * 0.008725), 2)))
         AS distance_traveled
FROM l
