-- Every purchase with the number of its buyer's views from 10 min before to 5 min
-- after, the first and last page up to the purchase and the first one after it.
WITH v AS (SELECT DISTINCT seq, username, url, ts FROM page_views WHERE ts IS NOT NULL),
     p AS (SELECT DISTINCT purchase_id, username, ts, amount_cents FROM purchases),
     j AS (SELECT p.*, v.seq AS view_seq, v.url, v.ts AS view_ts FROM p LEFT JOIN v
           ON v.username = p.username AND v.ts BETWEEN p.ts - 600000 AND p.ts + 300000)
SELECT purchase_id, username, ts, amount_cents, count(view_seq) AS views,
       list(url ORDER BY view_ts, view_seq) FILTER (view_ts <= ts)[1] AS entry_url,
       list(url ORDER BY view_ts, view_seq) FILTER (view_ts <= ts)[-1] AS last_url,
       list(url ORDER BY view_ts, view_seq) FILTER (view_ts > ts)[1] AS next_url
FROM j GROUP BY ALL
