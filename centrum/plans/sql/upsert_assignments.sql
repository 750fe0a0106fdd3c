-- km-3a's membership merged with fresh m-4d-00 assignments of points changed since 2026-06-01.
WITH tgt AS (
  SELECT point_id, cluster_id FROM run_assignments WHERE run_id = 'km-3a'
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY assigned_at DESC, cluster_id DESC NULLS LAST) = 1
), cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), fresh AS (
  SELECT point_id, dim1, dim2, dim3, dim4 FROM cur
  WHERE ingested_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-4d-00'),
src AS (
  SELECT point_id, cluster_id FROM fresh CROSS JOIN c
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY
    sqrt((dim1 - centroid[1])^2 + (dim2 - centroid[2])^2 + (dim3 - centroid[3])^2 + (dim4 - centroid[4])^2), cluster_id) = 1
)
SELECT coalesce(s.point_id, t.point_id) AS point_id,
  CASE WHEN s.point_id IS NOT NULL THEN s.cluster_id ELSE t.cluster_id END AS cluster_id,
  CASE WHEN s.point_id IS NOT NULL AND t.point_id IS NOT NULL THEN 'updated'
       WHEN s.point_id IS NOT NULL THEN 'inserted' ELSE 'kept' END AS action
FROM src s FULL OUTER JOIN tgt t ON s.point_id = t.point_id
