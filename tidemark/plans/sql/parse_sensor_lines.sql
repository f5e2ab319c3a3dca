-- Raw id,ts,vc lines typed into readings; lines that do not parse are marked invalid.
WITH l AS (SELECT DISTINCT seq, line FROM sensor_lines),
     s AS (SELECT seq, line, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                                  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM l),
     p AS (SELECT seq, line, f[1] AS f1,
                  CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS f2,
                  CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS f3,
                  len(f) >= 3 AS enough FROM s),
     v AS (SELECT seq, line, coalesce(enough AND f2 IS NOT NULL AND f3 IS NOT NULL, false) AS valid,
                  f1, f2, f3 FROM p)
SELECT seq, line, CASE WHEN valid THEN f1 END AS id, CASE WHEN valid THEN f2 END AS ts,
       CASE WHEN valid THEN f3 END AS vc, valid
FROM v
