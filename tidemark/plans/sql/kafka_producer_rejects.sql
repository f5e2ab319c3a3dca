-- Operator-typed lines that cannot be published: not blank, but without a
-- signed 64-bit time or a partition 0..7 in fields 2 and 3.
WITH s AS (SELECT seq, line,
                  CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
           FROM producer_lines),
     p AS (SELECT seq, line,
                  regexp_full_match(line, '[\t\n\x0B\f\r\x1C-\x1F\p{Z}]*')
                  AND NOT regexp_matches(line, '[\xA0\x{2007}\x{202F}]') AS blank,
                  len(f) >= 3
                  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
                  AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) < 8 AS ok
           FROM s)
SELECT seq, line FROM p WHERE NOT blank AND NOT coalesce(ok, false)
