-- Purchases credited to the buyer's last page view of the ten minutes before.
WITH p AS (SELECT DISTINCT * FROM purchases),
     v AS (SELECT DISTINCT seq, username, url, ts FROM page_views WHERE url IS NOT NULL),
     c AS (SELECT p.purchase_id, any_value(p.amount_cents) AS amount_cents,
                  max(CASE WHEN v.seq IS NOT NULL THEN {'ts': v.ts, 'seq': v.seq, 'url': v.url} END) AS last
           FROM p LEFT JOIN v ON v.username = p.username AND v.ts BETWEEN p.ts - 600000 AND p.ts
           GROUP BY p.purchase_id)
SELECT last.url AS url, count(*) AS purchases, CAST(sum(amount_cents) AS BIGINT) AS revenue_cents
FROM c GROUP BY last.url
