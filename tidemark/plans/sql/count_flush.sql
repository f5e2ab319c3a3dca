-- Per sensor, every tenth reading: count and sum of the nine readings before it.
WITH r AS (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE vc IS NOT NULL),
     n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM r),
     t AS (SELECT id, n, seq FROM n WHERE n % 10 = 0)
SELECT t.id, t.n, t.seq, count(*) AS readings, CAST(sum(x.vc) AS BIGINT) AS vc_sum
FROM t JOIN n x ON x.id = t.id AND x.n BETWEEN t.n - 9 AND t.n - 1
GROUP BY t.id, t.n, t.seq
