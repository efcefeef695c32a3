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
SELECT session_id, user_id, page_id, action_ts, click_category_id,
       CASE WHEN click_product_id = -1 THEN NULL ELSE click_product_id END AS click_product_id
FROM kinds WHERE action_kind = 'click'
