-- Top five by whole groups of equal values.
WITH t AS (SELECT line_id, file_path, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM number_lines WHERE line IS NOT NULL),
v AS (SELECT *, list_filter(list_transform(toks, lambda x: CASE WHEN x = '' THEN 'empty_token'
                 WHEN NOT regexp_full_match(x, '[+-]?[0-9]+') THEN 'not_integer'
                 WHEN TRY_CAST(x AS BIGINT) IS NULL THEN 'out_of_range' END), lambda y: y IS NOT NULL) AS problems
      FROM t),
n AS (SELECT CAST(unnest(toks) AS BIGINT) AS value FROM v WHERE len(problems) = 0),
f AS (SELECT value, count(*) AS cnt FROM n GROUP BY value),
g AS (SELECT value, cnt, sum(cnt) OVER (ORDER BY value DESC) AS cum,
             first_value(cnt) OVER (ORDER BY value DESC) AS c1 FROM f)
SELECT row_number() OVER (ORDER BY value DESC)::BIGINT AS pos, value
FROM n WHERE value IN (SELECT value FROM g WHERE cum - c1 < 5 AND cum - cnt < 5)
