WITH valid AS (
  SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts
  FROM (SELECT DISTINCT * FROM (SELECT * FROM user_visit_action UNION ALL SELECT * FROM app_visit_action))
  WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY action_ts, page_id) AS n FROM valid
),
starts AS (
  SELECT *, coalesce(action_ts - lag(action_ts) OVER (PARTITION BY session_id ORDER BY n) >= INTERVAL 30 MINUTE, true) AS opens FROM ordered
),
visits AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY session_id ORDER BY n) AS visit_no FROM starts)
SELECT session_id, visit_no, row_number() OVER w AS seq, page_id, action_ts,
       date_diff('millisecond', action_ts, lead(action_ts) OVER w) AS dwell_ms
FROM visits WINDOW w AS (PARTITION BY session_id, visit_no ORDER BY n)
