-- Per sensor: running total of values at every reading, with the reading's own time.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
                                       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_total
FROM r
