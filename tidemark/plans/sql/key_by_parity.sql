-- Readings keyed by the parity of their value.
WITH r AS (SELECT DISTINCT seq, vc FROM sensor_readings WHERE vc IS NOT NULL)
SELECT CASE WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS parity,
       count(*) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM r GROUP BY 1
