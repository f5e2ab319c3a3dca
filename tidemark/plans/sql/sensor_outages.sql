-- Stretches of more than ten minutes without a reading, per sensor.
WITH r AS (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS after,
                  max(ts) OVER () AS feed_end FROM sensor_readings)
SELECT id, ts AS silent_from, after AS silent_until, coalesce(after, feed_end) - ts AS silent_ms
FROM r WHERE coalesce(after, feed_end) - ts > 600000
