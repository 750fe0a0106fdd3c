-- Non-blank specimen lines whose fields before the last all read as numbers, as vectors.
WITH prep AS (
  SELECT line_id, source_file, line_no, regexp_replace(regexp_replace(value, '\r$', ''), ',+$', '') AS line
  FROM specimen_lines
), f AS (
  SELECT *, string_split(line, ',') AS parts FROM prep WHERE NOT regexp_full_match(line, '\s*')
), k AS (SELECT *, parts[1:len(parts) - 1] AS fields FROM f WHERE len(parts) > 1)
SELECT line_id, source_file, line_no, list_transform(fields, lambda x: trim(x, E' \t')::DOUBLE) AS features
FROM k
WHERE list_bool_and(list_transform(fields, lambda x: regexp_full_match(trim(x, E' \t'),
      '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity')))
