WITH m AS (
  SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'inventory_requests'
), a AS (
  SELECT json_extract(v, '$.inventory_requests[' || i || '].adjustment') AS adj
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(v->'inventory_requests'), 0) AS BIGINT))) AS i FROM m)
), l AS (
  SELECT timezone('UTC', TRY_CAST(adj->>'datetime' AS TIMESTAMPTZ)) AS ts, CAST(adj->>'reason_id' AS INTEGER) AS reason_id,
         adj->>'reason' AS reason, json_extract(adj, '$.line_items[' || j || ']') AS li
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(adj->'line_items'), 0) AS BIGINT))) AS j FROM a)
  WHERE CAST(adj->>'reason_id' AS INTEGER) = 2515
)
SELECT timezone('UTC', to_timestamp(floor(epoch(ts) / 300) * 300)) AS window_start,
       timezone('UTC', to_timestamp(floor(epoch(ts) / 300) * 300 + 300)) AS window_end, reason_id, reason,
       count(*) AS num_items, sum(CAST(li->>'quantity_adjusted' AS BIGINT)) AS total_quantity
FROM l WHERE ts IS NOT NULL GROUP BY ALL
