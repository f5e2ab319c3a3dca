-- Count, min, max, sum and mean of values per sensor and one-minute window.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, CAST(floor(ts / 60000) * 60000 AS BIGINT) AS window_start,
       CAST(floor(ts / 60000) * 60000 AS BIGINT) + 60000 AS window_end,
       count(*) AS readings, min(vc) AS vc_min, max(vc) AS vc_max,
       CAST(sum(vc) AS BIGINT) AS vc_sum, sum(vc) / count(*) AS vc_avg
FROM r GROUP BY ALL
