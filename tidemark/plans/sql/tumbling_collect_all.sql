-- All readings of each 5 s arrival-time window as a sorted list of seq.
WITH r AS (SELECT DISTINCT seq, epoch_us(arrived_at) // 5000000 AS b FROM sensor_readings)
SELECT make_timestamp(b * 5000000) AS window_start, make_timestamp((b + 1) * 5000000) AS window_end,
       count(*) AS readings, list(seq ORDER BY seq) AS seqs
FROM r GROUP BY b
