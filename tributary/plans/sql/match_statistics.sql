WITH m AS (
  SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'match_events'
), e AS (
  SELECT json_extract(v, '$.events[' || i || ']') AS ev
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(v->'events'), 0) AS BIGINT))) AS i FROM m)
), s AS (
  SELECT timezone('UTC', TRY_CAST(ev->>'updated_at' AS TIMESTAMPTZ)) AS ts, ev->>'type' AS type, ev->>'detail' AS detail FROM e
), w AS (
  SELECT timezone('UTC', to_timestamp(floor(epoch(ts) / 60) * 60 - k * 60)) AS ws, type, detail
  FROM s, range(5) r(k) WHERE ts IS NOT NULL
)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end,
       count(*) FILTER (WHERE detail = 'Normal Goal') AS goals,
       count(*) FILTER (WHERE detail = 'Own Goal') AS own_goals,
       count(*) FILTER (WHERE detail = 'Penalty') AS penalties,
       count(*) FILTER (WHERE contains(detail, 'Yellow')) AS yellow_cards,
       count(*) FILTER (WHERE lower(detail) = 'red card') AS red_cards,
       count(*) FILTER (WHERE starts_with(lower(type), 'subst')) AS substitutions
FROM w GROUP BY ws
