-- The ten URLs most often viewed by buyers in the ten minutes up to a purchase.
WITH v AS (SELECT DISTINCT seq, username, url, ts FROM page_views
           WHERE username IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL),
     p AS (SELECT DISTINCT purchase_id, username, ts FROM purchases
           WHERE username IS NOT NULL AND ts IS NOT NULL),
     pairs AS (SELECT DISTINCT p.purchase_id, v.url FROM p JOIN v
               ON v.username = p.username AND v.ts BETWEEN p.ts - 600000 AND p.ts),
     c AS (SELECT url, count(*) AS purchases FROM pairs GROUP BY url)
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, url COLLATE "binary") AS INTEGER) AS rank,
       url, purchases
FROM c ORDER BY purchases DESC, url COLLATE "binary" LIMIT 10
