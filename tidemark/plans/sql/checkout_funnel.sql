-- Users per day who went from product to cart, to checkout, to purchase.
WITH e AS (SELECT username, ts, CAST(floor(ts / 86400000) * 86400000 AS BIGINT) AS day_start,
                  CASE WHEN url LIKE '/product?%' THEN 1 WHEN url = '/cart' THEN 2
                       WHEN url = '/checkout' THEN 3 END AS step FROM page_views
           WHERE username IS NOT NULL AND ts IS NOT NULL
           UNION ALL
           SELECT username, ts, CAST(floor(ts / 86400000) * 86400000 AS BIGINT), 4 FROM purchases
           WHERE username IS NOT NULL AND ts IS NOT NULL),
     a AS (SELECT username, day_start, min(ts) AS t FROM e WHERE step = 1 GROUP BY ALL),
     b AS (SELECT username, day_start, min(ts) AS t FROM e JOIN a USING (username, day_start)
           WHERE step = 2 AND ts > t GROUP BY ALL),
     c AS (SELECT username, day_start, min(ts) AS t FROM e JOIN b USING (username, day_start)
           WHERE step = 3 AND ts > t GROUP BY ALL),
     d AS (SELECT username, day_start, min(ts) AS t FROM e JOIN c USING (username, day_start)
           WHERE step = 4 AND ts > t GROUP BY ALL),
     r AS (SELECT 1 AS step, day_start FROM a UNION ALL SELECT 2, day_start FROM b
           UNION ALL SELECT 3, day_start FROM c UNION ALL SELECT 4, day_start FROM d),
     n AS (SELECT * FROM (VALUES (1, 'product'), (2, 'cart'), (3, 'checkout'), (4, 'purchase')) t(step, name))
SELECT x.day_start, n.step, n.name, count(r.step) AS users
FROM (SELECT DISTINCT day_start FROM e) x CROSS JOIN n
LEFT JOIN r ON r.day_start = x.day_start AND r.step = n.step GROUP BY ALL
