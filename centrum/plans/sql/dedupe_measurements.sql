-- Latest delivery of each point with its number of deliveries.
SELECT point_id, dataset, dim1, dim2, dim3, dim4, label, recorded_at, ingested_at,
  count(*) OVER (PARTITION BY point_id) AS versions
FROM measurements
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) = 1
