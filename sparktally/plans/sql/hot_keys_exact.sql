-- First tokens holding at least 5% of keyed lines.
WITH k AS (SELECT split_part(line, ' ', 1) AS key, count(*)::BIGINT AS cnt
           FROM corpus_lines WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> '') GROUP BY 1)
SELECT key, cnt, (cnt / (SELECT sum(cnt) FROM k))::DOUBLE AS share
FROM k WHERE cnt >= 0.05 * (SELECT sum(cnt) FROM k)
