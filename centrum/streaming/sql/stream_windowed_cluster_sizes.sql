-- Daily counts per m-4d-00 cluster of distinct valid versions delivered within 2 days of measurement.
WITH v AS (
  SELECT DISTINCT point_id, ingested_at, recorded_at, dim1, dim2, dim3, dim4 FROM measurements
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
    AND ingested_at <= recorded_at + INTERVAL 2 DAY
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-4d-00'),
a AS (
  SELECT point_id, recorded_at, cluster_id FROM v CROSS JOIN c
  QUALIFY row_number() OVER (PARTITION BY point_id, ingested_at ORDER BY
    sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2), cluster_id) = 1
)
SELECT date_trunc('day', recorded_at) AS window_start, cluster_id, count(*) AS n FROM a GROUP BY ALL
