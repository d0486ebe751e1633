WITH q AS (
  SELECT msg_offset, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'coin_quotes'
), l AS (
  SELECT * FROM q WHERE (v->>'currency') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY v->>'currency' ORDER BY msg_offset DESC) = 1
)
SELECT v->>'currency' AS currency, v->>'name' AS name, TRY_CAST(v->>'price' AS DECIMAL(38,8)) AS price,
       timezone('UTC', TRY_CAST(v->>'price_timestamp' AS TIMESTAMPTZ)) AS price_timestamp,
       TRY_CAST(v->>'market_cap_dominance' AS DOUBLE) AS market_cap_dominance,
       TRY_CAST(nullif(v->>'max_supply', '') AS BIGINT) AS max_supply, d.description
FROM l LEFT JOIN coin_descriptions d ON d.currency = (l.v->>'currency')
