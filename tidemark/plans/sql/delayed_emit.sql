-- An arrival row per reading and a follow-up 10 s later per sensor and arrival instant.
WITH r AS (SELECT DISTINCT seq, id, arrived_at FROM sensor_readings)
SELECT 'arrival' AS kind, id, seq, timezone('UTC', arrived_at) AS at FROM r
UNION ALL
SELECT DISTINCT 'follow_up' AS kind, id, CAST(NULL AS BIGINT) AS seq,
       timezone('UTC', arrived_at) + INTERVAL 10 SECOND AS at FROM r
