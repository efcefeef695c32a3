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
)
SELECT session_id, min(user_id) AS user_id, min(action_ts) AS first_ts, max(action_ts) AS last_ts,
       date_diff('millisecond', min(action_ts), max(action_ts)) AS duration_ms, count(*) AS actions,
       count(DISTINCT page_id) AS distinct_pages,
       count(*) FILTER (WHERE action_kind = 'click') AS click_count,
       count(*) FILTER (WHERE action_kind = 'order') AS order_count,
       count(*) FILTER (WHERE action_kind = 'pay') AS pay_count
FROM kinds GROUP BY session_id
