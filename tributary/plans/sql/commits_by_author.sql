WITH l AS (
  SELECT * FROM (SELECT DISTINCT bucket, object_key, version_id, event_time, body FROM landed_objects
                 WHERE starts_with(object_key, 'webhooks/push/'))
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, version_id DESC) = 1
),
j AS (SELECT CAST(body AS JSON) AS b FROM l WHERE json_valid(body)),
c AS (
  SELECT json_extract(b, '$.commits[' || i || ']') AS c
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(b->'commits'), 0) AS BIGINT))) AS i FROM j)
)
SELECT c->'author'->>'name' AS author, count(*) AS commits FROM c GROUP BY 1
