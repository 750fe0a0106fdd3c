-- Specimen lines the 4-d job rejects, with the first failing rule as reason.
WITH prep AS (
  SELECT line_id, source_file, line_no, regexp_replace(regexp_replace(value, '\r$', ''), ',+$', '') AS line
  FROM specimen_lines
), kept AS (SELECT * FROM prep WHERE NOT regexp_full_match(line, '\s*')),
f AS (
  SELECT *, CASE WHEN len(string_split(line, ',')) > 1
                 THEN string_split(line, ',')[1:len(string_split(line, ',')) - 1] ELSE [] END AS fields
  FROM kept
), s AS (
  SELECT line_id, source_file, line_no,
    CASE WHEN NOT list_bool_and(list_transform(fields, lambda x: regexp_full_match(trim(x, E' \t'),
              '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity'))) THEN 'not_a_number'
         WHEN len(fields) <> 4 THEN 'wrong_count'
         WHEN NOT list_bool_and(list_transform(fields, lambda x: isfinite(trim(x, E' \t')::DOUBLE))) THEN 'not_finite'
    END AS reason
  FROM f
)
SELECT * FROM s WHERE reason IS NOT NULL
