-- Per dataset and dimension: null, non-finite and usable counts and stats of the current readings.
WITH cur AS (
  SELECT * FROM measurements
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
), long AS (
  SELECT dataset, 1 AS dim, dim1 AS v FROM cur UNION ALL
  SELECT dataset, 2, dim2 FROM cur UNION ALL
  SELECT dataset, 3, dim3 FROM cur UNION ALL
  SELECT dataset, 4, dim4 FROM cur
)
SELECT dataset, dim::INT AS dim, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE v IS NOT NULL AND NOT isfinite(v)) AS non_finite,
  min(v) FILTER (WHERE isfinite(v)) AS min, max(v) FILTER (WHERE isfinite(v)) AS max,
  avg(v) FILTER (WHERE isfinite(v)) AS mean, stddev_samp(v) FILTER (WHERE isfinite(v)) AS stddev
FROM long GROUP BY dataset, dim
