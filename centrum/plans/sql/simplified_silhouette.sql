-- Mean centroid-based silhouette per cluster of m-4d-00.
WITH cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), pts AS (
  SELECT point_id, dim1, dim2, dim3, dim4 FROM cur
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-4d-00'),
d AS (
  SELECT point_id, cluster_id,
    sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2) AS distance,
    row_number() OVER (PARTITION BY point_id ORDER BY
      sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2), cluster_id) AS r
  FROM pts CROSS JOIN c
), ab AS (
  SELECT point_id, max(CASE WHEN r = 1 THEN cluster_id END) AS cluster_id,
         max(CASE WHEN r = 1 THEN distance END) AS a, max(CASE WHEN r = 2 THEN distance END) AS b
  FROM d GROUP BY point_id
)
SELECT cluster_id, count(*) AS size,
       avg(CASE WHEN greatest(a, b) > 0 THEN (b - a) / greatest(a, b) ELSE 0.0 END) AS mean_s
FROM ab GROUP BY cluster_id
