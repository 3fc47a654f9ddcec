-- Token occurrences per source file.
SELECT file_path, word, count(*)::BIGINT AS cnt
FROM (SELECT file_path, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY file_path, word
