-- Each sensor's mean level per hour that time markers have closed, weighted by how long
-- each level holds; readings that came after their hour closed are left out.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
     w AS (SELECT *, ts // 3600000 * 3600000 AS hour_start,
                  max(CASE WHEN id = 'wm-marker' THEN ts END) OVER (ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark FROM r),
     k AS (SELECT * FROM w WHERE id <> 'wm-marker' AND vc BETWEEN 0 AND 99
           AND coalesce(hour_start + 3600000 - 1 > watermark, true)
           AND hour_start + 3600000 - 1 <= (SELECT max(ts) - 1 FROM r WHERE id = 'wm-marker')),
     h AS (SELECT *, coalesce(lead(ts) OVER (PARTITION BY id, hour_start ORDER BY ts, seq),
                              hour_start + 3600000) - ts AS held FROM k)
SELECT id, hour_start, count(*) AS levels, sum(vc * held) / sum(held) AS mean_level
FROM h GROUP BY id, hour_start
