-- One update pass from m-4d-00: mean of each centroid's members and the distance moved.
WITH cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), pts AS (
  SELECT point_id, dim1, dim2, dim3, dim4 FROM cur
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-4d-00'),
a AS (
  SELECT point_id, dim1, dim2, dim3, dim4, cluster_id FROM pts CROSS JOIN c
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY
    sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2), cluster_id) = 1
), m AS (
  SELECT cluster_id, avg(dim1) AS m1, avg(dim2) AS m2, avg(dim3) AS m3, avg(dim4) AS m4 FROM a GROUP BY cluster_id
)
SELECT cluster_id, [m1, m2, m3, m4] AS new_centroid,
  sqrt((m1 - centroid[1])^2 + (m2 - centroid[2])^2 + (m3 - centroid[3])^2 + (m4 - centroid[4])^2) AS shift
FROM m JOIN c USING (cluster_id)
