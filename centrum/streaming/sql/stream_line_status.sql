-- Status of every non-blank specimen line under the 4-d job's rules, numbers for good lines.
WITH prep AS (
  SELECT line_id, regexp_replace(regexp_replace(value, '\r$', ''), ',+$', '') AS line FROM specimen_lines
), kept AS (SELECT * FROM prep WHERE NOT regexp_full_match(line, '\s*')),
f AS (
  SELECT *, CASE WHEN len(string_split(line, ',')) > 1
                 THEN string_split(line, ',')[1:len(string_split(line, ',')) - 1] ELSE [] END AS fields
  FROM kept
), s AS (
  SELECT line_id, fields,
    CASE WHEN NOT list_bool_and(list_transform(fields, lambda x: regexp_full_match(trim(x, E' \t'),
              '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity'))) THEN 'not_a_number'
         WHEN len(fields) <> 4 THEN 'wrong_count'
         WHEN NOT list_bool_and(list_transform(fields, lambda x: isfinite(trim(x, E' \t')::DOUBLE))) THEN 'not_finite'
         ELSE 'ok'
    END AS status
  FROM f
)
SELECT line_id, status,
  CASE WHEN status = 'ok' THEN list_transform(fields, lambda x: trim(x, E' \t')::DOUBLE) END AS features
FROM s
