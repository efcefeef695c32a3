WITH valid AS (
  SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts
  FROM (SELECT DISTINCT * FROM user_visit_action)
  WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
first AS (SELECT user_id, min(CAST(action_ts AS DATE)) AS cohort_day FROM valid GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM first GROUP BY cohort_day)
SELECT cohort_day, CAST(CAST(action_ts AS DATE) - cohort_day AS INTEGER) AS day_no, any_value(cohort_users) AS cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / any_value(cohort_users) AS retention
FROM valid JOIN first USING (user_id) JOIN sizes USING (cohort_day) GROUP BY 1, 2
