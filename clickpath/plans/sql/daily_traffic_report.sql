WITH logs AS (
  SELECT 'site' AS channel, * FROM (SELECT DISTINCT * FROM user_visit_action)
  UNION ALL
  SELECT 'app', * FROM (SELECT DISTINCT * FROM app_visit_action)
),
valid AS (
  SELECT channel, area, user_id, session_id, CAST(substr(action_time, 1, 10) AS DATE) AS day,
         coalesce(click_category_id, -1) = -1 AND order_category_ids IS NOT NULL AS ordered
  FROM logs LEFT JOIN city_info USING (city_id)
  WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT day, if(grouping(channel) = 1, 'all', channel) AS channel, if(grouping(area) = 1, 'all', area) AS area,
       count(*) AS actions, count(DISTINCT user_id) AS visitors, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (ordered) AS orders, count(DISTINCT user_id) FILTER (ordered) AS buyers,
       count(DISTINCT user_id) FILTER (ordered) / count(DISTINCT user_id) AS conversion
FROM valid
GROUP BY GROUPING SETS ((day, channel, area), (day, channel), (day, area), (day))
HAVING grouping(area) = 1 OR area IS NOT NULL
