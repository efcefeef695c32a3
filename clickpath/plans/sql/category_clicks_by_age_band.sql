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
u AS (SELECT DISTINCT user_id, age FROM user_info)
SELECT CAST(click_category_id AS VARCHAR) AS category_id,
       CASE WHEN age BETWEEN 10 AND 59 THEN CAST(age // 10 AS VARCHAR) || '0-' || CAST(age // 10 AS VARCHAR) || '9'
            ELSE 'unknown' END AS age_band,
       count(*) AS click_count
FROM kinds LEFT JOIN u USING (user_id) WHERE action_kind = 'click' GROUP BY ALL
