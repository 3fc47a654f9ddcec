-- Distinct valid pairs and the lines giving each.
WITH t AS (SELECT line_id, file_path, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM pair_lines WHERE line IS NOT NULL),
c AS (SELECT *, toks[1] AS ta, toks[2] AS tb FROM t),
r AS (SELECT *, coalesce(
        CASE WHEN ta IS NULL THEN NULL WHEN ta = '' THEN 'empty_token'
             WHEN NOT regexp_full_match(ta, '[+-]?[0-9]+') THEN 'not_integer'
             WHEN TRY_CAST(ta AS INTEGER) IS NULL THEN 'out_of_range' END,
        CASE WHEN tb IS NULL THEN NULL WHEN tb = '' THEN 'empty_token'
             WHEN NOT regexp_full_match(tb, '[+-]?[0-9]+') THEN 'not_integer'
             WHEN TRY_CAST(tb AS INTEGER) IS NULL THEN 'out_of_range' END) AS reason,
        coalesce(TRY_CAST(ta AS INTEGER), 0) AS a, coalesce(TRY_CAST(tb AS INTEGER), 0) AS b
      FROM c)
SELECT a, b, count(*)::BIGINT AS n_lines FROM r WHERE reason IS NULL GROUP BY a, b
