-- Top 2 URLs per sliding 10 s / 5 s window, late views (zero disorder) dropped per window.
WITH v AS (SELECT DISTINCT seq, url, ts FROM page_views WHERE url IS NOT NULL AND ts IS NOT NULL),
     m AS (SELECT url, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                         AND 1 PRECEDING) - 1 AS wm FROM v),
     w AS (SELECT url, CAST((floor(ts / 5000) - i) * 5000 AS BIGINT) AS window_start, wm
           FROM m, range(2) r(i)),
     c AS (SELECT url, window_start, count(*) AS count FROM w
           WHERE wm IS NULL OR window_start + 10000 - 1 > wm GROUP BY url, window_start),
     r AS (SELECT *, row_number() OVER (PARTITION BY window_start
                                        ORDER BY count DESC, url COLLATE "binary") AS rank FROM c)
SELECT window_start, window_start + 10000 AS window_end, CAST(rank AS INTEGER) AS rank, url, count
FROM r WHERE rank <= 2
