-- High-water alarms: raised by a level of 80 or more, cleared by one below 60.  Levels
-- between leave the alarm as the last decisive level left it.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc BETWEEN 0 AND 99),
     s AS (SELECT *, coalesce(last_value(CASE WHEN vc >= 80 THEN true WHEN vc < 60 THEN false END IGNORE NULLS)
                  OVER (PARTITION BY id ORDER BY ts, seq), false) AS is_on FROM r),
     t AS (SELECT *, coalesce(lag(is_on) OVER (PARTITION BY id ORDER BY ts, seq), false) AS was_on FROM s),
     n AS (SELECT *, count(*) FILTER (is_on AND NOT was_on)
                  OVER (PARTITION BY id ORDER BY ts, seq) AS alarm FROM t)
SELECT id, arg_min(seq, (ts, seq)) AS raised_seq, min(ts) AS raised_at,
       min(ts) FILTER (NOT is_on) AS cleared_at, max(vc) FILTER (is_on) AS peak_vc,
       count(*) FILTER (is_on) AS readings
FROM n WHERE is_on OR was_on GROUP BY id, alarm
