-- The 3 current valid points with the smallest md5 of '42:<point_id>'.
WITH cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), pts AS (
  SELECT point_id, [dim1, dim2, dim3, dim4] AS features FROM cur
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
)
SELECT (row_number() OVER (ORDER BY md5('42:' || point_id::VARCHAR), point_id) - 1)::INT AS cluster_id,
       point_id, features AS centroid
FROM pts ORDER BY md5('42:' || point_id::VARCHAR), point_id LIMIT 3
