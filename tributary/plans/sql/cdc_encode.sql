WITH m AS (
  SELECT msg_offset, decode(msg_key) AS customer_id, decode(msg_value) AS value
  FROM raw_messages WHERE topic = 'retail_customers'
), l AS (
  SELECT *, lag(value) OVER (PARTITION BY customer_id ORDER BY msg_offset) AS prev FROM m
)
SELECT customer_id,
       CASE WHEN value IS NOT NULL AND prev IS NULL THEN 'c' WHEN value IS NOT NULL THEN 'u' ELSE 'd' END AS op,
       prev AS before, value AS after, msg_offset AS seq
FROM l WHERE value IS NOT NULL OR prev IS NOT NULL
