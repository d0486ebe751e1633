WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
),
p AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.phones'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)
SELECT CAST(a->>'customer_id' AS BIGINT) AS customer_id,
       CAST(to_json(coalesce(list_sort(list(a->>'value') FILTER (WHERE (a->>'value') IS NOT NULL)), [])) AS VARCHAR) AS phones_json,
       count(*) AS phone_count
FROM p WHERE op <> 'd' GROUP BY 1
