-- Lines per first token.
SELECT split_part(line, ' ', 1) AS key, count(*)::BIGINT AS cnt
FROM corpus_lines WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> '')
GROUP BY 1
