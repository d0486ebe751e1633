WITH t AS (
  SELECT timezone('UTC', TRY_CAST(v->>'time' AS TIMESTAMPTZ)) AS ts, TRY_CAST(v->>'price' AS DECIMAL(10,2)) AS price
  FROM (SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'ticker')
  WHERE v->>'product_id' = 'BTC-USD' AND v->>'side' = 'buy'
), w AS (
  SELECT timezone('UTC', to_timestamp(floor(epoch(ts) / 5) * 5)) AS ws, count(*) AS volume, min(price) AS min_price,
         max(price) AS max_price, CAST(avg(price) AS DOUBLE) AS avg_price
  FROM t WHERE ts IS NOT NULL GROUP BY 1
)
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end,
       ws + INTERVAL 5 SECOND - INTERVAL 1 MILLISECOND AS window_time,
       volume, min_price, max_price, avg_price,
       lag(volume) OVER o AS prev_volume, lag(min_price) OVER o AS prev_min_price,
       lag(max_price) OVER o AS prev_max_price, lag(avg_price) OVER o AS prev_avg_price,
       volume - lag(volume) OVER o AS volume_change, min_price - lag(min_price) OVER o AS min_price_change,
       max_price - lag(max_price) OVER o AS max_price_change, avg_price - lag(avg_price) OVER o AS avg_price_change
FROM w WINDOW o AS (ORDER BY ws)
