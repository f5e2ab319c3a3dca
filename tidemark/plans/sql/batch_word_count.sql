-- Occurrences of every comma-separated word.
WITH t AS (SELECT file, line_no, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks FROM text_lines),
     k AS (SELECT file, line_no, CAST(i AS INTEGER) AS pos, toks[i + 1] AS word
           FROM t, LATERAL (SELECT unnest(range(len(t.toks))) AS i))
SELECT word, count(*) AS count FROM k GROUP BY word
