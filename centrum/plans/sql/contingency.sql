-- Cluster-by-label counts per stored run with zero cells.
WITH mem AS (
  SELECT run_id, point_id, cluster_id FROM run_assignments
  QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY assigned_at DESC, cluster_id DESC NULLS LAST) = 1
), cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), lab AS (
  SELECT run_id, cluster_id, label FROM mem JOIN cur USING (point_id)
  WHERE cluster_id IS NOT NULL AND label IS NOT NULL
), cells AS (
  SELECT c.run_id, c.cluster_id, l.label
  FROM (SELECT DISTINCT run_id, cluster_id FROM lab) c JOIN (SELECT DISTINCT run_id, label FROM lab) l USING (run_id)
)
SELECT cells.run_id, cells.cluster_id, cells.label, count(lab.label) AS n
FROM cells LEFT JOIN lab USING (run_id, cluster_id, label)
GROUP BY cells.run_id, cells.cluster_id, cells.label
