-- Per sensor, values in 5 s arrival-time windows starting every 4 s.
WITH r AS (SELECT DISTINCT seq, id, vc, epoch_us(arrived_at) AS us FROM sensor_readings),
     w AS (SELECT id, seq, vc, (us // 4000000 - i) * 4000000 AS s FROM r, range(2) t(i)
           WHERE us < (us // 4000000 - i) * 4000000 + 5000000)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       list(vc ORDER BY seq) AS vcs
FROM w GROUP BY id, s
