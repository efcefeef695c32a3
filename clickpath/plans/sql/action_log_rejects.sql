SELECT DISTINCT * FROM user_visit_action
WHERE NOT coalesce(regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
                   AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
