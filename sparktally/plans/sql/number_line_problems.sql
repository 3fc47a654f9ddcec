-- Number lines with an invalid token, by the first invalid token.
WITH t AS (SELECT line_id, file_path, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM number_lines WHERE line IS NOT NULL),
v AS (SELECT *, list_filter(list_transform(toks, lambda x: CASE WHEN x = '' THEN 'empty_token'
                 WHEN NOT regexp_full_match(x, '[+-]?[0-9]+') THEN 'not_integer'
                 WHEN TRY_CAST(x AS BIGINT) IS NULL THEN 'out_of_range' END), lambda y: y IS NOT NULL) AS problems
      FROM t)
SELECT line_id, file_path, line, problems[1] AS reason FROM v WHERE len(problems) > 0
