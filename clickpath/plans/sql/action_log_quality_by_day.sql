WITH d AS (SELECT *, count(*) AS copies FROM user_visit_action GROUP BY ALL)
SELECT date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
                                           AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS bad_time_rows,
       count(*) FILTER (WHERE click_category_id IS NULL OR click_product_id IS NULL) AS null_click_id_rows
FROM d GROUP BY date
