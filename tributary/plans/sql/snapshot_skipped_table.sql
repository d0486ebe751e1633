WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
), k AS (
  SELECT CAST(CASE WHEN (p->>'op') = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
         CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a
  FROM e WHERE topic = 'shop.public.customers' AND (p->>'op') <> 'r'
), cur AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1)
SELECT id, coalesce(a->>'fname', a->>'given_name') AS fname, a->>'lname' AS lname, a->>'email' AS email,
       lsn AS last_seq
FROM cur WHERE op <> 'd'
