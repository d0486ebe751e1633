WITH l AS (SELECT decode(msg_value) AS line FROM raw_messages WHERE topic = 'access_log'),
p AS (
  SELECT '^\[\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}(?::?\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?\] "(?:.*?) (?:.*?) (?:.*?)" (.*?) (?:.*?) (?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)) (?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)) (?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)) (?:.*?) "(?:.*?)" "(?:.*?)" "(?:.*?)" "(?:.*?)" "(?:.*?)"' AS re
)
SELECT CASE WHEN regexp_matches(line, re) THEN regexp_extract(line, re, 1) END AS status_code, count(*) AS count
FROM l, p GROUP BY 1
