-- Corpus lines, one row per line_id.
SELECT DISTINCT * FROM corpus_lines
