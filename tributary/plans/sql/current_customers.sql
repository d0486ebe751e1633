WITH e AS (
  SELECT json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE topic = 'shop.public.customers' AND change_value IS NOT NULL
    AND json_valid(decode(change_value))
), k AS (
  SELECT CAST(CASE WHEN p->>'op' = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
         CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
  FROM e
), latest AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)
SELECT id, coalesce(a->>'fname', a->>'given_name') AS fname, a->>'lname' AS lname,
       a->>'email' AS email, a->>'street' AS street, a->>'zip' AS zip, a->>'city' AS city,
       a->>'phone' AS phone, CAST(a->>'status' AS INTEGER) AS status,
       make_timestamp(CAST(a->>'registered' AS BIGINT)) AS registered, lsn AS last_seq
FROM latest WHERE op <> 'd' AND id IS NOT NULL
