-- Each reading with its event time and the 5 s bounded-disorder watermark after it.
WITH r AS (SELECT DISTINCT seq, id, ts FROM sensor_readings)
SELECT seq, id, ts, make_timestamp(ts * 1000) AS event_time,
       max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 5001 AS watermark
FROM r
