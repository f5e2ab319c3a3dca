-- 5 s buckets of views per URL; late views give extra partial rows per watermark met.
WITH v AS (SELECT DISTINCT seq, url, ts FROM page_views WHERE url IS NOT NULL AND ts IS NOT NULL),
     w AS (SELECT url, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS window_start,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
           FROM v),
     l AS (SELECT url, window_start, coalesce(window_start + 5000 - 1 <= wm, false) AS late, wm FROM w)
SELECT url, window_start, window_start + 5000 AS window_end, late,
       CASE WHEN late THEN wm END AS watermark, count(*) AS count
FROM l GROUP BY ALL
