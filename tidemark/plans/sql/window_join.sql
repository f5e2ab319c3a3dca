-- Views and purchases of the same user in the same 5 s window.
WITH v AS (SELECT DISTINCT seq, username, url, ts FROM page_views
           WHERE username IS NOT NULL AND ts IS NOT NULL),
     p AS (SELECT DISTINCT purchase_id, username, ts FROM purchases
           WHERE username IS NOT NULL AND ts IS NOT NULL)
SELECT v.username, CAST(floor(v.ts / 5000) * 5000 AS BIGINT) AS window_start,
       CAST(floor(v.ts / 5000) * 5000 AS BIGINT) + 5000 AS window_end,
       v.seq AS view_seq, v.ts AS view_ts, v.url, p.purchase_id, p.ts AS purchase_ts
FROM v JOIN p ON v.username = p.username
 AND floor(v.ts / 5000) = floor(p.ts / 5000)
