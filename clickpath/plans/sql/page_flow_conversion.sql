WITH valid AS (
  SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts
  FROM (SELECT DISTINCT * FROM user_visit_action)
  WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
kinds AS (
  SELECT *, CASE WHEN coalesce(click_category_id, -1) <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS action_kind
  FROM valid
),
moves AS (
  SELECT session_id, page_id AS from_page, action_ts AS from_ts,
         lead(page_id) OVER w AS to_page, lead(action_ts) OVER w AS to_ts
  FROM valid WINDOW w AS (PARTITION BY session_id ORDER BY action_ts, page_id)
),
steps AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) AS s(from_page, to_page)),
t AS (SELECT m.from_page, m.to_page, count(*) AS transitions FROM moves m JOIN steps USING (from_page, to_page) GROUP BY ALL),
v AS (SELECT page_id AS from_page, count(*) AS visits FROM valid GROUP BY page_id)
SELECT '00000000-0000-0000-0000-000000000000' AS task_id, from_page, to_page, transitions, visits,
       100.0 * transitions / visits AS rate_pct
FROM t JOIN v USING (from_page)
