-- Scores of m-12d-1's assignment of the valid point vectors against their grades.
WITH v AS (
  SELECT vec_id, features, label FROM point_vectors
  WHERE features IS NOT NULL AND len(features) = 12
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-12d-1'),
a AS (
  SELECT vec_id, label, cluster_id FROM v CROSS JOIN c
  QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY
    sqrt(list_sum(list_transform(list_zip(features, centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2])))), cluster_id) = 1
), support AS (SELECT label, count(*) AS support FROM point_vectors WHERE label IS NOT NULL GROUP BY label),
cells AS (SELECT cluster_id, label, count(*) AS n FROM a WHERE label IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY cluster_id) AS size,
    row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, label DESC) AS r FROM cells
)
SELECT cluster_id, 'Cluster_' || cluster_id::VARCHAR AS cluster_name, ranked.label,
  n / size AS precision, n / support AS recall,
  2 * (n / size) * (n / support) / ((n / size) + (n / support)) AS f_score
FROM ranked JOIN support USING (label) WHERE r = 1
