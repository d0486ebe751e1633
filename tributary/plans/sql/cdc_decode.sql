WITH e AS (
  SELECT change_offset, topic, json_extract(decode(change_value), '$.payload') AS p
  FROM shop_changes
  WHERE change_value IS NOT NULL AND json_valid(decode(change_value))
), r AS (
  SELECT CAST(p->'source'->>'lsn' AS BIGINT) AS seq, p->>'op' AS op, p->'before' AS b, p->'after' AS a
  FROM e WHERE topic = 'shop.public.customers'
), rows AS (
  SELECT seq, '+I' AS kind, a AS img FROM r WHERE op IN ('r', 'c')
  UNION ALL SELECT seq, '-U', b FROM r WHERE op = 'u'
  UNION ALL SELECT seq, '+U', a FROM r WHERE op = 'u'
  UNION ALL SELECT seq, '-D', b FROM r WHERE op = 'd'
)
SELECT DISTINCT CAST(img->>'id' AS BIGINT) AS id, coalesce(img->>'fname', img->>'given_name') AS fname,
       img->>'lname' AS lname, img->>'email' AS email, img->>'street' AS street, img->>'zip' AS zip,
       img->>'city' AS city, img->>'phone' AS phone, CAST(img->>'status' AS INTEGER) AS status,
       make_timestamp(CAST(img->>'registered' AS BIGINT)) AS registered, kind AS _op, seq AS _seq
FROM rows
