WITH m AS (
  SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'claim_batches'
), c AS (
  SELECT try_strptime(v->>'claim_date', '%Y-%m-%d') AS claim_date, v->>'facility_id' AS facility_id,
         json_extract(v, '$.claims[' || i || ']') AS c
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(v->'claims'), 0) AS BIGINT))) AS i FROM m)
)
SELECT date_trunc('day', claim_date) AS window_start, date_trunc('day', claim_date) + INTERVAL 1 DAY AS window_end,
       claim_date, facility_id, c->>'member_id' AS member_id, c->>'procedure_code' AS procedure_code,
       count(*) AS duplicate_claims
FROM c WHERE claim_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
