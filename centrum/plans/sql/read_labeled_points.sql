-- Non-blank specimen lines as numbers before the last comma and the exact label text after it.
WITH prep AS (
  SELECT line_id, source_file, line_no, regexp_replace(regexp_replace(value, '\r$', ''), ',+$', '') AS line
  FROM specimen_lines
), k AS (
  SELECT *, string_split(regexp_extract(line, '^(.*),[^,]*$', 1), ',') AS fields, regexp_extract(line, '[^,]*$') AS label
  FROM prep WHERE NOT regexp_full_match(line, '\s*') AND contains(line, ',')
)
SELECT line_id, source_file, line_no, list_transform(fields, lambda x: trim(x, E' \t')::DOUBLE) AS features, label
FROM k
WHERE list_bool_and(list_transform(fields, lambda x: regexp_full_match(trim(x, E' \t'),
      '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity')))
