WITH valid AS (
  SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts
  FROM (SELECT DISTINCT * FROM user_visit_action)
  WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, user_id, session_id, page_id, action_ts, search_keyword,
       CASE WHEN click_category_id = -1 THEN NULL ELSE click_category_id END AS click_category_id,
       CASE WHEN click_product_id = -1 THEN NULL ELSE click_product_id END AS click_product_id,
       list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: x <> '') AS order_category_ids,
       list_filter(list_transform(string_split(order_product_ids, ','), lambda x: trim(x)), lambda x: x <> '') AS order_product_ids,
       list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: x <> '') AS pay_category_ids,
       list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: trim(x)), lambda x: x <> '') AS pay_product_ids,
       city_id
FROM valid
