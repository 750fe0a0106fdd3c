-- Every measurement row as id, 4-element vector and label.
SELECT point_id, [dim1, dim2, dim3, dim4] AS features, label FROM measurements
