-- Vectors held by several current valid points whose non-null labels disagree.
WITH cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), pts AS (
  SELECT point_id, label, [dim1, dim2, dim3, dim4] AS features FROM cur
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
)
SELECT features, count(*) AS points, list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS labels
FROM pts GROUP BY features
HAVING count(*) >= 2 AND count(DISTINCT label) >= 2
