-- Token counts of every token that the key/value text format can carry (no tab, LF or CR).
SELECT word AS key, count(*)::BIGINT AS cnt
FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
WHERE NOT regexp_matches(word, '[\t\n\r]')
GROUP BY word
