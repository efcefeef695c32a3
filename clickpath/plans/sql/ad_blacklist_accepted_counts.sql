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
bc AS (SELECT batch_id, day, userid, adid, count(*) AS click_count FROM clicks GROUP BY ALL),
run AS (SELECT *, sum(click_count) OVER (PARTITION BY day, userid, adid ORDER BY batch_id) AS running_count FROM bc),
cross_ AS (SELECT userid, min(batch_id) AS listed_batch FROM run WHERE running_count >= 100 GROUP BY userid),
acc AS (SELECT bc.* FROM bc LEFT JOIN cross_ USING (userid) WHERE listed_batch IS NULL OR batch_id <= listed_batch)
SELECT day, userid, adid, CAST(sum(click_count) AS BIGINT) AS click_count FROM acc GROUP BY ALL
