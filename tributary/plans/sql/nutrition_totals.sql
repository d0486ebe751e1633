WITH i AS (
  SELECT v->>'name' AS name, CAST(v->>'count' AS INTEGER) AS cnt
  FROM (SELECT CAST(decode(msg_value) AS JSON) AS v FROM raw_messages WHERE topic = 'fruit_intake')
)
SELECT i.name, sum(cnt) AS total_count,
       sum(cnt * calories) AS total_calories, sum(cnt * fat) AS total_fat,
       sum(cnt * sugar) AS total_sugar, sum(cnt * carbohydrates) AS total_carbohydrates,
       sum(cnt * protein) AS total_protein
FROM i LEFT JOIN nutrient_facts n ON i.name = n.fruit_name
GROUP BY i.name
