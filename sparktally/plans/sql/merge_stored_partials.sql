-- Stored partial counts summed per key cut at its first underscore.
WITH p AS (
  SELECT line_id, file_path, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM partial_lines WHERE line IS NOT NULL),
q AS (SELECT *, split_part(line, chr(9), 1) AS key,
             CASE WHEN len(f) < 2 THEN 'no_count'
                  WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'bad_count'
                  WHEN TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason,
             TRY_CAST(f[2] AS BIGINT) AS cnt
      FROM p)
SELECT split_part(key, '_', 1) AS key, sum(cnt)::BIGINT AS cnt FROM q WHERE reason IS NULL GROUP BY 1
