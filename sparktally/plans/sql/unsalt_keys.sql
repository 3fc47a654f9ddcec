-- Stored keys and the text before their first underscore.
SELECT line_id, split_part(line, chr(9), 1) AS raw_key, split_part(split_part(line, chr(9), 1), '_', 1) AS key
FROM partial_lines WHERE line IS NOT NULL
