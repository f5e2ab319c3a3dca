-- Per sensor and 5 s arrival-time window, the values in arrival order.
WITH r AS (SELECT DISTINCT seq, id, vc, epoch_us(arrived_at) // 5000000 AS b FROM sensor_readings)
SELECT id, make_timestamp(b * 5000000) AS window_start, make_timestamp((b + 1) * 5000000) AS window_end,
       list(vc ORDER BY seq) AS vcs
FROM r GROUP BY id, b
