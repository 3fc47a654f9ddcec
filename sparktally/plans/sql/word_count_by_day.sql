-- Token occurrences per day of arrival.
SELECT day, word, count(*)::BIGINT AS cnt
FROM (SELECT day, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM (SELECT CAST(read_at AS DATE) AS day, line FROM corpus_lines) WHERE line IS NOT NULL)
GROUP BY day, word
