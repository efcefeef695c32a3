WITH valid AS (
  SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts
  FROM (SELECT DISTINCT * FROM user_visit_action)
  WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
moves AS (
  SELECT CAST(action_ts AS DATE) AS day, page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_ts, page_id) AS to_page
  FROM valid
),
steps AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) AS s(from_page, to_page)),
t AS (SELECT m.day, m.from_page, m.to_page, count(*) AS transitions FROM moves m JOIN steps USING (from_page, to_page) GROUP BY ALL),
v AS (SELECT CAST(action_ts AS DATE) AS day, page_id AS from_page, count(*) AS visits FROM valid GROUP BY ALL)
SELECT day, from_page, to_page, transitions, visits, 100.0 * transitions / visits AS rate_pct
FROM t JOIN v USING (day, from_page)
