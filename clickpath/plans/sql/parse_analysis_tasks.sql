WITH j AS (
  SELECT task_id, condition,
         CASE WHEN json_valid(condition) AND json_type(condition) = 'OBJECT' THEN true ELSE false END AS ok
  FROM analysis_tasks
),
f AS (
  SELECT task_id, ok,
         CASE WHEN ok THEN nullif(trim(json_extract_string(condition, '$.startDate')), '') END AS s,
         CASE WHEN ok THEN nullif(trim(json_extract_string(condition, '$.endDate')), '') END AS e,
         CASE WHEN ok THEN list_filter(list_transform(string_split(json_extract_string(condition, '$.targetPageFlow'), ','),
                                                      lambda x: trim(x)), lambda x: x <> '') END AS items
  FROM j
),
t AS (
  SELECT *,
    coalesce(try_strptime(s, '%Y-%m-%d %H:%M:%S'),
             CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS TIMESTAMP) END) AS s_ts,
    coalesce(try_strptime(e, '%Y-%m-%d %H:%M:%S'),
             CASE WHEN regexp_full_match(e, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(e, '%Y-%m-%d') AS TIMESTAMP) END) AS e_ts,
    regexp_full_match(e, '\d{4}-\d{2}-\d{2}') AS e_day,
    items IS NOT NULL AND len(list_filter(items, lambda x: NOT regexp_full_match(x, '[+-]?\d+') OR try_cast(x AS BIGINT) IS NULL)) = 0 AS integral
  FROM f
),
p AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'json'
         WHEN (s IS NOT NULL AND s_ts IS NULL) OR (e IS NOT NULL AND e_ts IS NULL) THEN 'bound'
         WHEN s_ts IS NOT NULL AND e_ts IS NOT NULL
              AND ((e_day AND s_ts >= e_ts + INTERVAL 1 DAY) OR (NOT e_day AND s_ts > e_ts)) THEN 'order'
         WHEN items IS NULL OR len(items) < 2 OR NOT integral THEN 'flow'
    END AS problem
  FROM t
)
SELECT task_id, s AS start_bound, e AS end_bound,
       CASE WHEN integral THEN list_transform(items, lambda x: CAST(x AS BIGINT)) END AS flow,
       problem IS NULL AS valid, problem
FROM p
