-- Initial-centroid lines as numbers, numbered by line order among non-blank lines of each set.
WITH prep AS (
  SELECT start_set, line_no, regexp_replace(regexp_replace(value, '\r$', ''), ',+$', '') AS line FROM start_lines
), kept AS (SELECT * FROM prep WHERE NOT regexp_full_match(line, '\s*'))
SELECT start_set, (row_number() OVER (PARTITION BY start_set ORDER BY line_no) - 1)::INT AS cluster_id,
  list_transform(string_split(line, ','), lambda f: trim(f)::DOUBLE) AS centroid
FROM kept
