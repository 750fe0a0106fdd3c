-- Best-overlapping km-3b cluster for each km-3a cluster and the disagreement counts.
WITH mem AS (
  SELECT run_id, point_id, cluster_id FROM run_assignments
  QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY assigned_at DESC, cluster_id DESC NULLS LAST) = 1
), a AS (SELECT point_id, cluster_id FROM mem WHERE run_id = 'km-3a' AND cluster_id IS NOT NULL),
b AS (SELECT point_id, cluster_id FROM mem WHERE run_id = 'km-3b' AND cluster_id IS NOT NULL),
sa AS (SELECT cluster_id AS cluster_a, count(*) AS size_a FROM a GROUP BY 1),
sb AS (SELECT cluster_id AS cluster_b, count(*) AS size_b FROM b GROUP BY 1),
pairs AS (
  SELECT sa.cluster_a, sb.cluster_b, size_a, size_b,
    (SELECT count(*) FROM a JOIN b USING (point_id) WHERE a.cluster_id = sa.cluster_a AND b.cluster_id = sb.cluster_b) AS shared
  FROM sa CROSS JOIN sb
), best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY cluster_a ORDER BY shared DESC, cluster_b) = 1
)
SELECT cluster_a, cluster_b, shared, size_a - shared AS only_a, size_b - shared AS only_b,
  (size_a - shared = 0 AND size_b - shared = 0) AS identical
FROM best
