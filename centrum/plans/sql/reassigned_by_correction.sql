-- Points whose first and last valid versions fall in different clusters of m-4d-00.
WITH v AS (
  SELECT DISTINCT point_id, ingested_at, dim1, dim2, dim3, dim4 FROM measurements
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-4d-00'),
a AS (
  SELECT point_id, ingested_at, cluster_id FROM v CROSS JOIN c
  QUALIFY row_number() OVER (PARTITION BY point_id, ingested_at ORDER BY
    sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2), cluster_id) = 1
), fl AS (
  SELECT point_id, arg_min(cluster_id, ingested_at) AS first_cluster, arg_max(cluster_id, ingested_at) AS last_cluster,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at, count(*) AS versions
  FROM a GROUP BY point_id
)
SELECT point_id, first_cluster, last_cluster, first_ingested_at, last_ingested_at FROM fl
WHERE versions >= 2 AND first_cluster <> last_cluster
