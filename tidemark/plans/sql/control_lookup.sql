-- Each reading labelled by the latest control (largest ts, then seq) at or before its time.
WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings),
     c AS (SELECT DISTINCT seq, ts, value FROM control_events WHERE ts IS NOT NULL),
     m AS (SELECT r.seq, max({'t': c.ts, 's': c.seq, 'v': c.value}) AS ctl
           FROM r LEFT JOIN c ON c.ts <= r.ts GROUP BY r.seq)
SELECT r.seq, r.id, r.ts, r.vc, m.ctl.s AS control_seq,
       CASE WHEN m.ctl.v = '1' THEN 'config1' WHEN m.ctl.v = '0' THEN 'config0' ELSE 'other' END AS label
FROM r JOIN m USING (seq)
