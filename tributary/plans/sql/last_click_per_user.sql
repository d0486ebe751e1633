WITH c AS (
  SELECT msg_offset, v->>'ip' AS ip, CAST(v->>'userid' AS BIGINT) AS userid, v->>'remote_user' AS remote_user,
         try_strptime(v->>'time', '%Y-%m-%d %H:%M:%S') AS time, v->>'request' AS request, v->>'status' AS status,
         v->>'bytes' AS bytes, v->>'referrer' AS referrer, v->>'agent' AS agent
  FROM (SELECT msg_offset, CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'web_clicks')
), l AS (
  SELECT * FROM c WHERE userid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY time DESC NULLS LAST, msg_offset DESC) = 1
), e AS (
  SELECT json_extract(decode(change_value), '$.payload') AS p FROM shop_changes
  WHERE topic = 'shop.public.customers' AND change_value IS NOT NULL AND json_valid(decode(change_value))
), k AS (
  SELECT CAST(CASE WHEN (p->>'op') = 'd' THEN p->'before'->>'id' ELSE p->'after'->>'id' END AS BIGINT) AS id,
         CAST(p->'source'->>'lsn' AS BIGINT) AS lsn, p->>'op' AS op, p->'after' AS a FROM e
), cur AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1)
SELECT l.userid, coalesce(a->>'fname', a->>'given_name') AS first_name, a->>'lname' AS last_name,
       a->>'phone' AS phone, ip, remote_user, time, request,
       CASE WHEN len(string_split(request, ' ')) >= 2 THEN string_split(request, ' ')[2] END AS url,
       status, bytes, referrer, agent
FROM l JOIN cur ON cur.id = l.userid AND cur.op <> 'd'
