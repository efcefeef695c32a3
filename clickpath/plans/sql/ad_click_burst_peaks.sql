WITH recs AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM ad_click_log),
parts AS (SELECT *, string_split(regexp_replace(line, '\s+$', ''), ' ') AS f FROM recs),
clicks AS (
  SELECT CAST(f[1] AS BIGINT) AS ms, f[4] AS userid, f[5] AS adid
  FROM parts
  WHERE len(f) >= 5 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
    AND regexp_full_match(f[1], '\d+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
),
m AS (SELECT userid, adid, ms // 60000 AS minute, count(*) AS n FROM clicks GROUP BY ALL),
w AS (SELECT userid, adid, minute,
             sum(n) OVER (PARTITION BY userid, adid ORDER BY minute RANGE BETWEEN 89 PRECEDING AND CURRENT ROW) AS c
      FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY userid, adid ORDER BY c DESC, minute) AS rn FROM w)
SELECT userid, adid, CAST(c AS BIGINT) AS peak_clicks, epoch_ms((minute - 89) * 60000) AS window_start,
       epoch_ms((minute + 1) * 60000) AS window_end
FROM r WHERE rn = 1
