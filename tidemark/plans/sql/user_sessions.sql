-- Visits: each user's views without a pause of more than 30 minutes.
WITH v AS (SELECT DISTINCT seq, username, url, ts FROM page_views
           WHERE username IS NOT NULL AND ts IS NOT NULL),
     g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY username ORDER BY ts, seq) <= 1800000
                          THEN 0 ELSE 1 END AS opens FROM v),
     s AS (SELECT *, sum(opens) OVER (PARTITION BY username ORDER BY ts, seq) AS visit FROM g)
SELECT username, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views,
       count(DISTINCT url) AS urls, (list(url ORDER BY ts, seq))[1] AS entry_url,
       (list(url ORDER BY ts, seq))[-1] AS exit_url
FROM s GROUP BY username, visit
