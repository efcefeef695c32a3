WITH recs AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM ad_click_log),
parts AS (SELECT *, string_split(regexp_replace(line, '\s+$', ''), ' ') AS f FROM recs),
clicks AS (
  SELECT src_partition, src_offset, arrival_ts, f[1] AS ms_text, CAST(f[1] AS BIGINT) AS ms,
         epoch_ms(CAST(f[1] AS BIGINT)) AS click_ts, CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS day,
         f[2] AS area, f[3] AS city, f[4] AS userid, f[5] AS adid,
         CAST(floor(epoch_ms(arrival_ts) / 5000) AS BIGINT) AS batch_id
  FROM parts
  WHERE len(f) >= 5 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
    AND regexp_full_match(f[1], '\d+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
),
per AS (SELECT day, area, adid, count(*) AS click_count FROM clicks GROUP BY ALL)
SELECT day, area, CAST(rank AS INTEGER) AS rank, adid, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, adid) AS rank FROM per)
WHERE rank <= 3
