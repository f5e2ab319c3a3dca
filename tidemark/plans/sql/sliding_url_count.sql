-- Views per URL in 10 s event-time windows sliding every 5 s.
WITH v AS (
  SELECT DISTINCT seq, url, ts FROM page_views
  WHERE url IS NOT NULL AND ts IS NOT NULL
), w AS (
  SELECT url, CAST((floor(ts / 5000) - i) * 5000 AS BIGINT) AS window_start
  FROM v, range(2) r(i)
)
SELECT url, window_start, window_start + 10000 AS window_end, count(*) AS count
FROM w GROUP BY url, window_start
