-- Running sum of values per round-robin lane (2 lanes) in arrival order.
WITH r AS (SELECT DISTINCT seq, ts, vc FROM sensor_readings WHERE vc IS NOT NULL),
     l AS (SELECT *, CAST((row_number() OVER (ORDER BY seq) - 1) % 2 AS INTEGER) AS lane FROM r)
SELECT seq, lane, ts, CAST(sum(vc) OVER (PARTITION BY lane ORDER BY seq
                                         ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_total
FROM l
