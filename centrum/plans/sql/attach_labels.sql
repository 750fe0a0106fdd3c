-- Current label of every current run member; null cluster ids kept.
WITH mem AS (
  SELECT run_id, point_id, cluster_id FROM run_assignments
  QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY assigned_at DESC, cluster_id DESC NULLS LAST) = 1
), cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
)
SELECT run_id, point_id, cluster_id, label FROM mem JOIN cur USING (point_id)
