-- First token and repeatable salt (line_id modulo 10) for the hot key 5.
SELECT line_id, split_part(line, ' ', 1) AS key,
       CASE WHEN split_part(line, ' ', 1) = '5' THEN (line_id % 10)::INT END AS salt
FROM corpus_lines WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> '')
