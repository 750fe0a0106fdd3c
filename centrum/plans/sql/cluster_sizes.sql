-- Members per cluster of every stored run, one current membership per point and run.
WITH mem AS (
  SELECT run_id, point_id, cluster_id FROM run_assignments
  QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY assigned_at DESC, cluster_id DESC NULLS LAST) = 1
)
SELECT run_id, cluster_id, count(*) AS size FROM mem WHERE cluster_id IS NOT NULL GROUP BY run_id, cluster_id
