-- Per sensor at every reading: the reading with the largest value so far, latest wins ties.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL),
     h AS (SELECT seq, id, max({'v': vc, 's': seq, 't': ts}) OVER (
             PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m FROM r)
SELECT seq, m.s AS holder_seq, id, m.t AS ts, m.v AS vc FROM h
