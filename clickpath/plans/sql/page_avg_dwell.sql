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
)
SELECT from_page AS page_id, CAST(sum(date_diff('millisecond', from_ts, to_ts)) // count(*) AS BIGINT) AS avg_dwell_ms,
       count(*) AS samples
FROM moves WHERE to_page IS NOT NULL GROUP BY from_page
