-- Cluster-by-label counts of the current versions that are valid and labelled.
WITH cur AS (
  SELECT * FROM measurements QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-4d-00'),
a AS (
  SELECT point_id, label, cluster_id FROM cur CROSS JOIN c
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4) AND label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY
    sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2), cluster_id) = 1
)
SELECT cluster_id, label, count(*) AS n FROM a GROUP BY ALL
