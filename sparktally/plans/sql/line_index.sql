-- Line numbers of each token in each file.
SELECT word, file_path, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_path, line_no, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY word, file_path
