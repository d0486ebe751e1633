WITH m AS (
  SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'device_readings'
), r AS (
  SELECT v->>'patient_id' AS patient_id, v->>'device_id' AS device_id,
         v->>'measurement_type' AS measurement_type, timezone('UTC', TRY_CAST(v->>'measured_at' AS TIMESTAMPTZ)) AS measured_at,
         CASE WHEN CAST(v->>'signal_strength_percentage' AS INTEGER) < 90 THEN 'CHECK SIGNAL' ELSE 'GOOD SIGNAL' END AS signal_status,
         CASE WHEN CAST(v->>'battery_percentage' AS INTEGER) > 80 THEN 'BATTERY GOOD'
              WHEN CAST(v->>'battery_percentage' AS INTEGER) > 50 THEN 'BATTERY OKAY' ELSE 'BATTERY LOW' END AS battery_status,
         json_extract(v, '$.values[' || i || ']') AS rd
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(v->'values'), 0) AS BIGINT))) AS i FROM m)
)
SELECT patient_id, device_id, measurement_type, measured_at,
       coalesce(max(CAST(rd->>'value' AS INTEGER)) FILTER (WHERE rd->>'type' = 'diastolic'), -1) AS diastolic,
       coalesce(max(CAST(rd->>'value' AS INTEGER)) FILTER (WHERE rd->>'type' = 'systolic'), -1) AS systolic,
       coalesce(max(CAST(rd->>'value' AS INTEGER)) FILTER (WHERE rd->>'type' = 'pulse'), -1) AS pulse,
       coalesce(max(CAST(rd->>'value' AS INTEGER)) FILTER (WHERE rd->>'type' = 'irregular'), -1) AS irregular,
       signal_status, battery_status
FROM r GROUP BY patient_id, device_id, measurement_type, measured_at, signal_status, battery_status
