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
p AS (
  SELECT action_kind, CAST(click_product_id AS VARCHAR) AS product_id FROM kinds
  WHERE action_kind = 'click' AND click_product_id IS NOT NULL AND click_product_id <> -1
  UNION ALL
  SELECT action_kind, trim(x) FROM kinds, unnest(string_split(order_product_ids, ',')) AS t(x)
  WHERE action_kind = 'order' AND trim(x) <> ''
  UNION ALL
  SELECT action_kind, trim(x) FROM kinds, unnest(string_split(pay_product_ids, ',')) AS t(x)
  WHERE action_kind = 'pay' AND trim(x) <> ''
)
SELECT product_id, count(*) FILTER (WHERE action_kind = 'click') AS click_count,
       count(*) FILTER (WHERE action_kind = 'order') AS order_count,
       count(*) FILTER (WHERE action_kind = 'pay') AS pay_count
FROM p GROUP BY product_id
