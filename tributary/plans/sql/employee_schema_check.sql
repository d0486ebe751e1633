WITH m AS (
WITH m AS (
  SELECT msg_offset, decode(msg_value) AS raw,
         CASE WHEN json_valid(decode(msg_value)) AND json_type(decode(msg_value)) = 'OBJECT'
              THEN CAST(decode(msg_value) AS JSON) END AS v
  FROM raw_messages WHERE topic = 'employees'
)
SELECT msg_offset,
       CASE WHEN json_type(v->'empid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(v->>'empid' AS INTEGER) END AS empid,
       CASE WHEN json_type(v->'SSN') = 'VARCHAR' THEN v->>'SSN' END AS SSN,
       CASE WHEN json_type(v->'fname') = 'VARCHAR' THEN v->>'fname' END AS fname,
       CASE WHEN json_type(v->'lname') = 'VARCHAR' THEN v->>'lname' END AS lname,
       CASE WHEN json_type(v->'address') = 'VARCHAR' THEN v->>'address' END AS address
FROM m WHERE v IS NOT NULL
)
SELECT * FROM m WHERE empid IS NOT NULL AND SSN IS NOT NULL AND fname IS NOT NULL
  AND lname IS NOT NULL AND address IS NOT NULL
