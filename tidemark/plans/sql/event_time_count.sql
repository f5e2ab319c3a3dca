-- Readings per sensor and 5 s event-time window.
WITH r AS (SELECT DISTINCT seq, id, ts FROM sensor_readings)
SELECT id, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS window_start,
       CAST(floor(ts / 5000) * 5000 AS BIGINT) + 5000 AS window_end, count(*) AS count
FROM r GROUP BY ALL
