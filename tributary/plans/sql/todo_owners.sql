WITH t AS (
  SELECT CAST(v->>'id' AS BIGINT) AS id, v->>'text' AS text, CAST(v->>'user_id' AS BIGINT) AS user_id,
         strptime(v->>'due', '%Y-%m-%d %H:%M:%S.%g') AS due
  FROM (SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'todos')
)
SELECT id, text, user_id, due, u.user_name
FROM t LEFT JOIN user_directory u ON u.user_no = abs(t.user_id % 10)
