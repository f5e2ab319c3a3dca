-- For every word occurrence in stream order, the count of that word so far.
WITH t AS (SELECT file, line_no, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks FROM text_lines),
     k AS (SELECT file, line_no, CAST(i AS INTEGER) AS pos, toks[i + 1] AS word
           FROM t, LATERAL (SELECT unnest(range(len(t.toks))) AS i))
SELECT file, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY file COLLATE "binary", line_no, pos
                      ROWS UNBOUNDED PRECEDING) AS count
FROM k
