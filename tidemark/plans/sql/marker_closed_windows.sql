-- Per sensor and 5 s window, counts of windows closed by marker records only.
WITH r AS (SELECT DISTINCT seq, id, ts FROM sensor_readings),
     w AS (SELECT *, max(CASE WHEN id = 'wm-marker' THEN ts END) OVER (
                   ORDER BY seq ROWS UNBOUNDED PRECEDING) - 1 AS wm,
                  CAST(floor(ts / 5000) * 5000 AS BIGINT) AS window_start FROM r),
     f AS (SELECT max(ts) - 1 AS final FROM r WHERE id = 'wm-marker')
SELECT id, window_start, window_start + 5000 AS window_end, count(*) AS count
FROM w, f
WHERE id <> 'wm-marker' AND (wm IS NULL OR window_start + 5000 - 1 > wm)
  AND window_start + 5000 - 1 <= f.final
GROUP BY id, window_start
