-- Support of each non-null current label.
WITH cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
)
SELECT label, count(*) AS support FROM cur WHERE label IS NOT NULL GROUP BY label
