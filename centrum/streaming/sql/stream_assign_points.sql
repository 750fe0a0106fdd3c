-- Every distinct valid measurement version with its nearest m-4d-00 centroid.
WITH v AS (
  SELECT DISTINCT point_id, ingested_at, dim1, dim2, dim3, dim4 FROM measurements
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-4d-00')
SELECT point_id, ingested_at, cluster_id,
  sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2) AS distance
FROM v CROSS JOIN c
QUALIFY row_number() OVER (PARTITION BY point_id, ingested_at ORDER BY distance, cluster_id) = 1
