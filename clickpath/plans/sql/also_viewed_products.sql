WITH valid AS (
  SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts
  FROM (SELECT DISTINCT * FROM user_visit_action)
  WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
views AS (
  SELECT DISTINCT session_id, click_product_id AS p FROM valid WHERE click_product_id <> -1 AND click_category_id <> -1
),
pairs AS (
  SELECT a.p AS product_id, b.p AS also_product_id, count(*) AS shared_sessions
  FROM views a JOIN views b ON a.session_id = b.session_id AND a.p <> b.p GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared_sessions DESC, also_product_id) AS rank,
       also_product_id, shared_sessions
FROM pairs QUALIFY rank <= 10
