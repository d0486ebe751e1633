WITH e AS (
WITH w AS (
  SELECT v->>'id' AS id, v->>'title' AS title, v->>'link' AS link, CAST(v->>'guidislink' AS BOOLEAN) AS guidislink,
         try_strptime(substr(v->>'published', 6), '%d %b %Y %H:%M:%S GMT') AS published,
         v->>'summary' AS summary, v->>'author' AS author, v->>'comments' AS comments
  FROM (SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'wiki_feed')
  WHERE v->>'author' IS NOT NULL AND NOT contains(lower(v->>'author'), 'bot')
)
SELECT id, title, link, guidislink, published, summary, author, comments,
       CASE WHEN regexp_matches(id, '[?&]diff=') THEN regexp_extract(id, '[?&]diff=([^&#]*)', 1) END AS diff_id, CASE WHEN regexp_matches(id, '[?&]oldid=') THEN regexp_extract(id, '[?&]oldid=([^&#]*)', 1) END AS oldid, CASE WHEN regexp_matches(id, '[?&]title=') THEN regexp_extract(id, '[?&]title=([^&#]*)', 1) END AS url_title,
       CASE WHEN contains(CASE WHEN regexp_matches(id, '[?&]title=') THEN regexp_extract(id, '[?&]title=([^&#]*)', 1) END, ':') THEN split_part(CASE WHEN regexp_matches(id, '[?&]title=') THEN regexp_extract(id, '[?&]title=([^&#]*)', 1) END, ':', 1) END AS type
FROM w
), a AS (
  SELECT author FROM e WHERE type IS NULL GROUP BY author ORDER BY count(*) DESC, author LIMIT 1
)
SELECT DISTINCT published, title, link FROM e WHERE type IS NULL AND author = (SELECT author FROM a)
ORDER BY published DESC, link LIMIT 10
