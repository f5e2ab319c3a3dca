-- Each reading with a value as three rows: value, square, cube.
WITH r AS (SELECT DISTINCT seq, CAST(vc AS BIGINT) AS v FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, CAST(p AS INTEGER) AS power,
       CASE p WHEN 1 THEN v WHEN 2 THEN v * v ELSE v * v * v END AS value
FROM r, range(1, 4) t(p)
