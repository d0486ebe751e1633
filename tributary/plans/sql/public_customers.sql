WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
),
c AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.customers'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
),
p AS (
  SELECT * FROM (
    SELECT topic, CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
           CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
    FROM e WHERE topic = 'shop.public.phones'
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
),
ph AS (
  SELECT CAST(a->>'customer_id' AS BIGINT) AS customer_id, CAST(a->>'id' AS BIGINT) AS pid,
         a->>'value' AS value, coalesce(CAST(a->>'preferred' AS BOOLEAN), false) AS preferred
  FROM p WHERE op <> 'd'
), agg AS (
  SELECT customer_id, arg_min(value, pid) FILTER (WHERE preferred) AS preferred_phone,
         list_sort(list(value) FILTER (WHERE NOT preferred AND value IS NOT NULL)) AS further
  FROM ph GROUP BY 1
)
SELECT c.id, coalesce(a->>'fname', a->>'given_name') AS first_name, a->>'lname' AS last_name,
       a->>'email' AS email, a->>'zip' AS zip, coalesce(a->>'phone', agg.preferred_phone) AS phone,
       CASE CAST(a->>'status' AS INTEGER) WHEN 1 THEN 'NEW' WHEN 2 THEN 'VIP' WHEN 3 THEN 'BLOCKED'
            ELSE 'STANDARD' END AS status,
       strftime(make_timestamp(CAST(a->>'registered' AS BIGINT)), '%d-%m-%Y') AS registration_date,
       coalesce(agg.further, []) AS further_phones
FROM c LEFT JOIN agg ON agg.customer_id = c.id WHERE c.op <> 'd'
