-- Pairs of neighbouring tokens, with each follower's share among all followers of its word.
WITH t AS (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS t FROM corpus_lines WHERE line IS NOT NULL),
pairs AS (SELECT t[i] AS word, t[i + 1] AS next_word FROM (SELECT t, unnest(range(1, len(t))) AS i FROM t)),
counts AS (SELECT word, next_word, count(*)::BIGINT AS cnt FROM pairs GROUP BY ALL)
SELECT word, next_word, cnt, cnt / sum(cnt) OVER (PARTITION BY word) AS share FROM counts
