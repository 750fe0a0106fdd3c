-- Five members nearest to each centroid of m-4d-00, ties by smaller point_id.
WITH cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), pts AS (
  SELECT point_id, dim1, dim2, dim3, dim4 FROM cur
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-4d-00'),
d AS (
  SELECT point_id, cluster_id,
    sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2) AS distance
  FROM pts CROSS JOIN c
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_id) = 1
), r AS (
  SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY distance, point_id))::INT AS rank,
         point_id, distance FROM d
)
SELECT * FROM r WHERE rank <= 5
