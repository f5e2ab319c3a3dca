-- The two most viewed URLs per sliding 10 s / 5 s window, ties by URL.
WITH v AS (
  SELECT DISTINCT seq, url, ts FROM page_views
  WHERE url IS NOT NULL AND ts IS NOT NULL
), w AS (
  SELECT url, CAST((floor(ts / 5000) - i) * 5000 AS BIGINT) AS window_start
  FROM v, range(2) r(i)
), c AS (
  SELECT url, window_start, count(*) AS count FROM w GROUP BY url, window_start
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY count DESC, url COLLATE "binary") AS rank
  FROM c
)
SELECT window_start, window_start + 10000 AS window_end, CAST(rank AS INTEGER) AS rank,
       url, count
FROM r WHERE rank <= 2
