-- Occurrences of every token: lines cut at each single space, trailing empty tokens dropped.
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY word
