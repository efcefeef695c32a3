WITH recs AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM ad_click_log),
parts AS (SELECT *, string_split(regexp_replace(coalesce(line, ''), '\s+$', ''), ' ') AS f FROM recs)
SELECT src_partition, src_offset, arrival_ts, line,
       CASE WHEN line IS NULL OR len(f) < 5 OR f[1] = '' OR f[2] = '' OR f[3] = '' OR f[4] = '' OR f[5] = '' THEN 'fields'
            ELSE 'timestamp' END AS reason
FROM parts
WHERE line IS NULL OR len(f) < 5 OR f[1] = '' OR f[2] = '' OR f[3] = '' OR f[4] = '' OR f[5] = ''
   OR NOT regexp_full_match(f[1], '\d+') OR try_cast(f[1] AS BIGINT) IS NULL
