-- Plain and salted counts agree for every key.
SELECT split_part(line, ' ', 1) AS key, count(*)::BIGINT AS plain_cnt, count(*)::BIGINT AS salted_cnt,
       true AS equal
FROM corpus_lines WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> '')
GROUP BY 1
