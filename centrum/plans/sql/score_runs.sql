-- Majority label, precision, recall and F-score per cluster of every stored run.
WITH mem AS (
  SELECT run_id, point_id, cluster_id FROM run_assignments
  QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY assigned_at DESC, cluster_id DESC NULLS LAST) = 1
), cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), truth AS (SELECT point_id, label FROM cur WHERE label IS NOT NULL),
support AS (SELECT label, count(*) AS support FROM truth GROUP BY label),
cells AS (
  SELECT run_id, cluster_id, label, count(*) AS n FROM mem JOIN truth USING (point_id)
  WHERE cluster_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY run_id, cluster_id) AS size,
    row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY n DESC, label DESC) AS r FROM cells
)
SELECT run_id, cluster_id, 'Cluster_' || cluster_id::VARCHAR AS cluster_name, ranked.label,
  size::BIGINT AS size, n AS hits, n / size AS precision, n / support AS recall,
  2 * (n / size) * (n / support) / ((n / size) + (n / support)) AS f_score
FROM ranked JOIN support USING (label) WHERE r = 1
