-- Per point: its newest valid version and that version's nearest m-4d-00 centroid.
WITH v AS (
  SELECT DISTINCT point_id, ingested_at, dim1, dim2, dim3, dim4 FROM measurements
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-4d-00')
SELECT point_id, cluster_id, ingested_at FROM v CROSS JOIN c
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY
  sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2), cluster_id) = 1
