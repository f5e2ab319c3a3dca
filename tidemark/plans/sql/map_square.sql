-- Each reading with the square of its value.
SELECT DISTINCT seq, vc, CAST(vc AS BIGINT) * vc AS vc_squared FROM sensor_readings
