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
per AS (
  SELECT c.area, k.click_product_id AS product_id, count(*) AS click_count
  FROM kinds k JOIN city_info c USING (city_id)
  WHERE k.action_kind = 'click' AND k.click_product_id IS NOT NULL AND k.click_product_id <> -1
  GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rank FROM per)
SELECT r.area, CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name,
       CASE json_extract_string(p.extend_info, '$.product_status') WHEN '0' THEN 'own' WHEN '1' THEN 'third_party' END
         AS product_status,
       r.click_count
FROM r LEFT JOIN product_info p USING (product_id) WHERE r.rank <= 3
