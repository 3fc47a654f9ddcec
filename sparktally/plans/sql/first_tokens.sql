-- The text before the first space of every line that has a first token.
SELECT line_id, split_part(line, ' ', 1) AS key
FROM corpus_lines WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> '')
