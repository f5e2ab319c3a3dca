-- Per sensor and 5 s window, parsed readings not late under a 2 s disorder watermark.
WITH l AS (SELECT DISTINCT seq, line FROM sensor_lines),
     s AS (SELECT seq, line, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                                  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM l),
     p AS (SELECT seq, line, f[1] AS f1,
                  CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS f2,
                  CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS f3,
                  len(f) >= 3 AS enough FROM s),
     v AS (SELECT seq, line, coalesce(enough AND f2 IS NOT NULL AND f3 IS NOT NULL, false) AS valid,
                  f1, f2, f3 FROM p),
     w AS (SELECT f1 AS id, f2 AS ts, max(f2) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                   AND 1 PRECEDING) - 2001 AS wm
           FROM v WHERE valid)
SELECT id, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS window_start,
       CAST(floor(ts / 5000) * 5000 AS BIGINT) + 5000 AS window_end, count(*) AS count
FROM w WHERE wm IS NULL OR floor(ts / 5000) * 5000 + 5000 - 1 > wm
GROUP BY ALL
