-- Lines per (first token, repeatable salt).
SELECT key, salt, count(*)::BIGINT AS cnt FROM (
  SELECT split_part(line, ' ', 1) AS key,
         CASE WHEN split_part(line, ' ', 1) = '5' THEN (line_id % 10)::INT END AS salt
  FROM corpus_lines WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> ''))
GROUP BY key, salt
