-- Views of /cart whose user neither buys nor opens the cart again within 10 minutes.
WITH c AS (SELECT DISTINCT seq, username, ts FROM page_views
           WHERE url = '/cart' AND username IS NOT NULL AND ts IS NOT NULL),
     again AS (SELECT seq, username, ts,
                      lead(ts) OVER (PARTITION BY username ORDER BY ts, seq) AS next_ts FROM c)
SELECT seq, username, ts, ts + 600000 AS abandoned_at FROM again
WHERE (next_ts IS NULL OR next_ts > ts + 600000)
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.username = again.username
                  AND p.ts BETWEEN again.ts AND again.ts + 600000)
