WITH recs AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM ad_click_log),
parts AS (SELECT *, string_split(regexp_replace(line, '\s+$', ''), ' ') AS f FROM recs),
clicks AS (
  SELECT CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS day, f[2] AS area, f[5] AS adid,
         CAST(floor(epoch_ms(arrival_ts) / 5000) AS BIGINT) AS batch_id
  FROM parts
  WHERE len(f) >= 5 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
    AND regexp_full_match(f[1], '\d+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
),
c AS (SELECT batch_id, day, area, adid, count(*) AS n FROM clicks GROUP BY ALL),
t AS (SELECT DISTINCT batch_id, day, area FROM c),
tot AS (
  SELECT t.batch_id, t.day, t.area, c.adid, sum(c.n) AS click_count
  FROM t JOIN c ON c.day = t.day AND c.area = t.area AND c.batch_id <= t.batch_id
  GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id, day, area ORDER BY click_count DESC, adid) AS rk FROM tot)
SELECT batch_id, day, area, CAST(rk AS INTEGER) AS rank, adid, CAST(click_count AS BIGINT) AS click_count
FROM r WHERE rk <= 3
