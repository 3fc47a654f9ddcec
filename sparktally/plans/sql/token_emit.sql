-- One (token, 1) row per token occurrence.
SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word, 1::BIGINT AS cnt FROM corpus_lines WHERE line IS NOT NULL
