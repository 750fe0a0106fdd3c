-- Rand index and adjusted Rand index of km-3a and km-3b over the points both clustered.
WITH mem AS (
  SELECT run_id, point_id, cluster_id FROM run_assignments
  QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY assigned_at DESC, cluster_id DESC NULLS LAST) = 1
), j AS (
  SELECT a.cluster_id AS ca, b.cluster_id AS cb
  FROM (SELECT * FROM mem WHERE run_id = 'km-3a' AND cluster_id IS NOT NULL) a
  JOIN (SELECT * FROM mem WHERE run_id = 'km-3b' AND cluster_id IS NOT NULL) b USING (point_id)
), cells AS (SELECT ca, cb, count(*)::DOUBLE AS nij FROM j GROUP BY ALL),
t AS (
  SELECT (SELECT count(*) FROM j) AS n,
    (SELECT sum(nij * (nij - 1) / 2) FROM cells) AS idx,
    (SELECT sum(ai * (ai - 1) / 2) FROM (SELECT sum(nij) AS ai FROM cells GROUP BY ca)) AS sa,
    (SELECT sum(bj * (bj - 1) / 2) FROM (SELECT sum(nij) AS bj FROM cells GROUP BY cb)) AS sb
), e AS (SELECT *, n::DOUBLE * (n - 1) / 2 AS cn, sa * sb / (n::DOUBLE * (n - 1) / 2) AS expected, (sa + sb) / 2 AS maximum FROM t)
SELECT n, (cn + 2 * idx - sa - sb) / cn AS rand_index,
  CASE WHEN maximum - expected <> 0 THEN (idx - expected) / (maximum - expected) END AS adjusted_rand_index
FROM e
