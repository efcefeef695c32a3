WITH valid AS (
  SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts
  FROM (SELECT DISTINCT * FROM user_visit_action)
  WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
recs AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM ad_click_log),
parts AS (SELECT string_split(regexp_replace(line, '\s+$', ''), ' ') AS f FROM recs),
clicks AS (
  SELECT CAST(f[1] AS BIGINT) AS ms, f[4] AS userid, f[5] AS adid FROM parts
  WHERE len(f) >= 5 AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> '' AND regexp_full_match(f[1], '\d+')
),
orders AS (
  SELECT row_number() OVER () AS id, CAST(user_id AS VARCHAR) AS userid, epoch_ms(action_ts) AS ms FROM valid
  WHERE coalesce(click_category_id, -1) = -1 AND order_category_ids IS NOT NULL
),
credited AS (
  SELECT id, arg_min(adid, (o.ms - c.ms, adid)) AS adid FROM orders o JOIN clicks c USING (userid)
  WHERE c.ms BETWEEN o.ms - 86400000 AND o.ms GROUP BY id
),
counts AS (SELECT adid, count(*) AS n FROM credited GROUP BY adid)
SELECT adid, count(*) AS click_count, coalesce(any_value(n), 0) AS order_count, coalesce(any_value(n), 0) / count(*) AS orders_per_click
FROM clicks LEFT JOIN counts USING (adid) GROUP BY adid
