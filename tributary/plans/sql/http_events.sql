WITH l AS (
  SELECT decode(msg_value) AS line FROM raw_messages WHERE topic = 'access_log'
), m AS (
  SELECT line, regexp_matches(line, '^\[(\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}(?::?\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)\] "(.*?) (.*?) (.*?)" ([+-]?\d+) (.*?) ([+-]?\d+)') AS ok,
         '^\[(\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}(?::?\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)\] "(.*?) (.*?) (.*?)" ([+-]?\d+) (.*?) ([+-]?\d+)' AS re
  FROM l
)
SELECT line AS _raw,
       CASE WHEN ok THEN timezone('UTC', TRY_CAST(upper(regexp_extract(line, re, 1)) AS TIMESTAMPTZ)) END AS _time,
       CASE WHEN ok THEN regexp_extract(line, re, 2) END AS req_method,
       CASE WHEN ok THEN regexp_extract(line, re, 3) END AS req_path,
       CASE WHEN ok THEN regexp_extract(line, re, 4) END AS req_proto,
       CASE WHEN ok THEN regexp_extract(line, re, 6) END AS req_flags,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(line, re, 5) AS INTEGER) END AS resp_status,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(line, re, 7) AS INTEGER) END AS resp_size
FROM m
