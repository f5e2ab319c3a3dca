-- Per sensor and 5 s arrival-time window, the mean value.
WITH r AS (SELECT DISTINCT seq, id, vc, epoch_us(arrived_at) // 5000000 AS b
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, make_timestamp(b * 5000000) AS window_start, make_timestamp((b + 1) * 5000000) AS window_end,
       count(*) AS readings, sum(vc) / count(*) AS vc_avg
FROM r GROUP BY id, b
