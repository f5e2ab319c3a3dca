-- Per one-minute window: all views and those late under a 2 s disorder watermark.
WITH v AS (SELECT DISTINCT seq, ts FROM page_views WHERE ts IS NOT NULL),
     w AS (SELECT ts, CAST(floor(ts / 60000) * 60000 AS BIGINT) AS window_start,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
           FROM v)
SELECT window_start, window_start + 60000 AS window_end, count(*) AS records,
       count(*) FILTER (WHERE window_start + 60000 - 1 <= wm) AS late_records
FROM w GROUP BY window_start
