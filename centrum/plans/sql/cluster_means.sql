-- Mean of the members' current valid readings per cluster of every stored run.
WITH mem AS (
  SELECT run_id, point_id, cluster_id FROM run_assignments
  QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY assigned_at DESC, cluster_id DESC NULLS LAST) = 1
), cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), pts AS (
  SELECT point_id, dim1, dim2, dim3, dim4 FROM cur
  WHERE isfinite(dim1) AND isfinite(dim2) AND isfinite(dim3) AND isfinite(dim4)
)
SELECT run_id, cluster_id, [avg(dim1), avg(dim2), avg(dim3), avg(dim4)] AS centroid, count(*) AS size
FROM mem JOIN pts USING (point_id) WHERE cluster_id IS NOT NULL GROUP BY run_id, cluster_id
