WITH m AS (
  SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'item_changes'
), r AS (
  SELECT v->>'eventName' AS ev, CAST(v->'dynamodb'->>'SequenceNumber' AS BIGINT) AS seq,
         timezone('UTC', to_timestamp(CAST(v->'dynamodb'->>'ApproximateCreationDateTime' AS BIGINT))) AS change_time,
         v->'dynamodb'->'NewImage' AS n, v->'dynamodb'->'OldImage' AS o FROM m
), k AS (
  SELECT '+I' AS op, n AS img, seq, change_time FROM r WHERE ev = 'INSERT'
  UNION ALL SELECT '-U', o, seq, change_time FROM r WHERE ev = 'MODIFY'
  UNION ALL SELECT '+U', n, seq, change_time FROM r WHERE ev = 'MODIFY'
  UNION ALL SELECT '-D', o, seq, change_time FROM r WHERE ev = 'REMOVE'
)
SELECT DISTINCT img->'pk'->>'S' AS pk,
       TRY_CAST(coalesce(img->'qty'->>'N', img->'qty'->>'S') AS BIGINT) AS qty, img->'label'->>'S' AS label,
       TRY_CAST(coalesce(img->'price'->>'N', img->'price'->>'S') AS DECIMAL(18,2)) AS price,
       op AS _op, seq AS _seq, change_time
FROM k
