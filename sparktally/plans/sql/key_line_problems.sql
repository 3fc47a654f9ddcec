-- Corpus rows without a first token.
SELECT line_id, file_path, line_no,
       CASE WHEN line IS NULL THEN 'null_line' ELSE 'no_token' END AS reason
FROM corpus_lines WHERE line IS NULL OR (line <> '' AND rtrim(line, ' ') = '')
