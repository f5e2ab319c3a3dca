-- Each reading with the watermark in force on arrival and how far behind it is.
WITH r AS (SELECT DISTINCT seq, id, ts FROM sensor_readings),
     w AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING) - 5001 AS watermark FROM r)
SELECT seq, id, ts, watermark, watermark - ts AS behind_ms,
       coalesce(ts <= watermark, false) AS late
FROM w
