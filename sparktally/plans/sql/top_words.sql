-- The 100 most frequent tokens, ties by token.
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS pos, word, cnt
FROM (SELECT word, count(*)::BIGINT AS cnt
      FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM corpus_lines WHERE line IS NOT NULL) GROUP BY word)
QUALIFY pos <= 100
