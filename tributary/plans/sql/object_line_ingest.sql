WITH d AS (SELECT DISTINCT bucket, object_key, version_id, body FROM landed_objects
           WHERE content_type = 'text/plain' AND body <> ''),
s AS (SELECT object_key, version_id,
             string_split_regex(regexp_replace(body, '\n$', ''), '\r?\n') AS parts FROM d)
SELECT object_key, version_id, CAST(i AS INTEGER) AS line_no, regexp_replace(parts[i], '\r$', '') AS line
FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM s)
