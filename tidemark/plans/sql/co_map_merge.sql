-- Views and purchases merged into one activity stream.
SELECT 'view' AS kind, seq AS ref, username, ts, url AS detail
FROM (SELECT DISTINCT seq, username, url, ts FROM page_views)
UNION ALL
SELECT 'purchase' AS kind, purchase_id AS ref, username, ts, CAST(amount_cents AS VARCHAR) AS detail
FROM (SELECT DISTINCT purchase_id, username, ts, amount_cents FROM purchases)
