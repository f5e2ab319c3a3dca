-- Per sensor at every reading: running max of values, time of the sensor's first reading.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       max(vc) OVER w AS vc_max
FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
