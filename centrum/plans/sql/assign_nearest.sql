-- Nearest centroid of m-12d-1 for each valid 12-element point vector.
WITH v AS (
  SELECT vec_id, features FROM point_vectors
  WHERE features IS NOT NULL AND len(features) = 12
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
), c AS (SELECT DISTINCT cluster_id, centroid FROM centroid_sets WHERE model_id = 'm-12d-1'),
d AS (
  SELECT vec_id, cluster_id,
    sqrt(list_sum(list_transform(list_zip(features, centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
  FROM v CROSS JOIN c
)
SELECT vec_id, cluster_id, distance FROM d
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster_id) = 1
