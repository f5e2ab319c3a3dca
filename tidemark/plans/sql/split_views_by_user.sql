-- Every view with its route: the exact named user's own output, else main.
SELECT DISTINCT seq, username, url, ts,
       CASE WHEN username = 'lumen42' THEN 'lumen42'
            WHEN username = 'tessel9' THEN 'tessel9' ELSE 'main' END AS route
FROM page_views
