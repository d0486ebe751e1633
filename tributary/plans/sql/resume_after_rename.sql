WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
)
SELECT change_offset,
       CAST((CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END)->>'id' AS BIGINT) AS id,
       p->>'op' AS op,
       coalesce((CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END)->>'fname',
                (CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END)->>'given_name') AS first_name,
       (CASE WHEN (p->>'op') = 'd' THEN p->'before' ELSE p->'after' END)->>'lname' AS last_name
FROM e WHERE topic = 'shop.public.customers'
