-- Per sensor and 5 s window, readings not dropped by a zero-disorder watermark.
WITH r AS (SELECT DISTINCT seq, id, ts FROM sensor_readings),
     w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                   AND 1 PRECEDING) - 1 AS wm,
                  CAST(floor(ts / 5000) * 5000 AS BIGINT) AS window_start FROM r)
SELECT id, window_start, window_start + 5000 AS window_end, count(*) AS count
FROM w WHERE wm IS NULL OR window_start + 5000 - 1 > wm
GROUP BY id, window_start
