-- Smallest and largest shift of one update pass for every 4-d saved model.
WITH cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), pts AS (
  SELECT point_id, dim1, dim2, dim3, dim4 FROM cur
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
), c AS (SELECT DISTINCT model_id, cluster_id, centroid FROM centroid_sets WHERE model_id LIKE 'm-4d-%'),
a AS (
  SELECT model_id, point_id, dim1, dim2, dim3, dim4, cluster_id FROM pts CROSS JOIN c
  QUALIFY row_number() OVER (PARTITION BY model_id, point_id ORDER BY
    sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2), cluster_id) = 1
), m AS (
  SELECT model_id, cluster_id, avg(dim1) AS m1, avg(dim2) AS m2, avg(dim3) AS m3, avg(dim4) AS m4 FROM a GROUP BY ALL
), s AS (
  SELECT model_id, sqrt((m1 - centroid[1])^2 + (m2 - centroid[2])^2 + (m3 - centroid[3])^2 + (m4 - centroid[4])^2) AS shift
  FROM m JOIN c USING (model_id, cluster_id)
)
SELECT model_id, min(shift) AS min_shift, max(shift) AS max_shift,
  min(shift) < 1e-15 AS stop_any, max(shift) < 1e-15 AS stop_all
FROM s GROUP BY model_id
