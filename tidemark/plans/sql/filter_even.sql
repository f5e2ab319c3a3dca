-- Readings whose value is even.
SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc % 2 = 0
