WITH l AS (
  SELECT * FROM (SELECT DISTINCT bucket, object_key, version_id, event_time, body FROM landed_objects
                 WHERE starts_with(object_key, 'webhooks/stats/'))
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, version_id DESC) = 1
),
j AS (SELECT CAST(body AS JSON) AS b FROM l WHERE json_valid(body)),
e AS (
  SELECT json_extract(b, '$.events[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(b->'events'), 0) AS BIGINT))) AS i FROM j)
)
SELECT e->>'ID' AS ID, e->>'Country' AS Country, e->>'CountryCode' AS CountryCode, e->>'Slug' AS Slug,
       CAST(e->>'NewConfirmed' AS BIGINT) AS NewConfirmed, CAST(e->>'TotalConfirmed' AS BIGINT) AS TotalConfirmed,
       CAST(e->>'NewDeaths' AS BIGINT) AS NewDeaths, CAST(e->>'TotalDeaths' AS BIGINT) AS TotalDeaths,
       CAST(e->>'NewRecovered' AS BIGINT) AS NewRecovered, CAST(e->>'TotalRecovered' AS BIGINT) AS TotalRecovered,
       timezone('UTC', TRY_CAST(e->>'Date' AS TIMESTAMPTZ)) AS Date
FROM e
