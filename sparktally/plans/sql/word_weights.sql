-- Occurrences of every token per source file, weighted by how few files hold it.
WITH counts AS (
  SELECT file_path, word, count(*)::BIGINT AS cnt
  FROM (SELECT file_path, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM corpus_lines WHERE line IS NOT NULL)
  GROUP BY file_path, word
)
SELECT file_path, word, cnt, n_files, cnt * ln((SELECT count(DISTINCT file_path) FROM counts) / n_files) AS weight
FROM counts JOIN (SELECT word, count(*)::BIGINT AS n_files FROM counts GROUP BY word) USING (word)
