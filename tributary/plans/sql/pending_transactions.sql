WITH mk AS (
  SELECT change_offset, arrived_at, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE topic = 'shop.transaction' AND change_value IS NOT NULL AND json_valid(decode(change_value))
), m AS (
  SELECT p->>'id' AS tx_id, p->>'status' AS status, CAST(p->>'event_count' AS BIGINT) AS event_count,
         p->'data_collections' AS dcs, CAST(p->>'ts_ms' AS BIGINT) AS ts_ms, arrived_at, change_offset
  FROM mk WHERE (p->>'id') IS NOT NULL
), firsts AS (
  SELECT tx_id, arrived_at AS first_arrival, change_offset AS first_offset FROM m
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY arrived_at, change_offset) = 1
), summ AS (
  SELECT tx_id, bool_or(status = 'BEGIN') AS has_begin, bool_or(status = 'END') AS has_end,
         min(ts_ms) FILTER (WHERE status = 'BEGIN') AS begin_ms, min(ts_ms) FILTER (WHERE status = 'END') AS end_ms,
         arg_max(dcs, change_offset) FILTER (WHERE status = 'END') AS dcs
  FROM m GROUP BY tx_id
), ch AS (
  SELECT change_offset, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE topic IN ('shop.public.customers', 'shop.public.phones', 'shop.public.orders',
                  'shop.public.order_lines', 'shop.public.shipments', 'shop.public.reviews')
    AND change_value IS NOT NULL AND json_valid(decode(change_value))
), c AS (
  SELECT p->'transaction'->>'id' AS tx_id, p->'source'->>'table' AS tbl,
         CAST(p->'transaction'->>'data_collection_order' AS BIGINT) AS ord, min(change_offset) AS first_off
  FROM ch WHERE (p->'transaction'->>'id') IS NOT NULL GROUP BY 1, 2, 3
), ex AS (
  SELECT tx_id, regexp_extract(json_extract_string(dcs, '$[' || i || '].data_collection'), '[^.]*$') AS tbl,
         CAST(json_extract(dcs, '$[' || i || '].event_count') AS BIGINT) AS expected
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(dcs), 0) AS BIGINT))) AS i FROM summ)
), exl AS (
  SELECT ex.tx_id, ex.tbl, ex.expected,
         (SELECT count(*) FROM c WHERE c.tx_id = ex.tx_id AND c.tbl = ex.tbl) AS received
  FROM ex WHERE ex.tbl IN ('customers', 'phones', 'orders', 'order_lines', 'shipments', 'reviews')
), per AS (
  SELECT tx_id, count(*) FILTER (WHERE received <> expected) AS short_tables, sum(expected) AS announced,
         sum(received) AS received, list_sort(list(tbl)) AS tables
  FROM exl GROUP BY tx_id
), st AS (
  SELECT s.*, f.first_arrival, f.first_offset, per.announced, per.received, per.tables,
         s.has_begin AND s.has_end AND coalesce(per.short_tables, 0) = 0 AS complete
  FROM summ s JOIN firsts f USING (tx_id) LEFT JOIN per USING (tx_id)
), blocker AS (
  SELECT first_arrival AS ba, first_offset AS bo FROM st WHERE NOT complete
  ORDER BY first_arrival, first_offset LIMIT 1
), rel AS (
  SELECT st.*, complete AND (NOT EXISTS (SELECT 1 FROM blocker)
         OR (first_arrival, first_offset) < (SELECT (ba, bo) FROM blocker)) AS released
  FROM st
)

SELECT tx_id, CASE WHEN complete THEN 'blocked' ELSE 'incomplete' END AS status,
       CASE WHEN complete THEN 0 WHEN NOT has_end THEN NULL
            ELSE coalesce(announced, 0) - coalesce(received, 0) END AS missing,
       timezone('UTC', first_arrival) AS first_arrival
FROM rel WHERE NOT released
