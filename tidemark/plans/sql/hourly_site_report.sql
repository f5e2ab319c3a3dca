-- Views, visitors, purchases, buyers and revenue per hour.
WITH e AS (SELECT DISTINCT 'view' AS kind, seq AS ref, username, ts, 0 AS amount_cents FROM page_views
           UNION ALL
           SELECT DISTINCT 'purchase', purchase_id, username, ts, amount_cents FROM purchases)
SELECT CAST(floor(ts / 3600000) * 3600000 AS BIGINT) AS hour_start,
       count(*) FILTER (kind = 'view') AS views,
       count(DISTINCT username) FILTER (kind = 'view') AS users,
       count(*) FILTER (kind = 'purchase') AS purchases,
       count(DISTINCT username) FILTER (kind = 'purchase') AS buyers,
       CAST(sum(amount_cents) AS BIGINT) AS revenue_cents
FROM e WHERE ts IS NOT NULL GROUP BY 1
