WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
),
c AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.reviews'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
),
ch AS (
  SELECT CAST(p->'after'->>'id' AS BIGINT) AS id, count(DISTINCT CAST(p->'source'->>'lsn' AS BIGINT)) AS n
  FROM e WHERE topic = 'shop.public.reviews' AND p->>'op' IN ('c', 'r', 'u')
    AND (p->>'op' IN ('c', 'r') OR (p->'after'->>'review_text') IS DISTINCT FROM (p->'before'->>'review_text'))
  GROUP BY 1
)
SELECT c.id, a->>'item_id' AS item_id, a->>'review_text' AS review_text, lsn AS last_seq,
       coalesce(ch.n, 0) AS text_changes
FROM c LEFT JOIN ch ON ch.id = c.id WHERE c.op <> 'd'
